"""Column expressions shared by the readers and the reports."""

from logtally.functions.expressions import (
    is_error,
    round2,
    split_request,
    status_category,
    target_path,
    target_query,
    to_ms,
    user_agent_category,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    with_time_partitions,
)
