"""Column sets shared by every job.

The *stored* table is what ingestion writes: 17 columns, the last four of
which are the UTC year, month, day and hour of ``timestamp`` and double as
the partition keys of the store.  The *analysis view* renames a few columns
and fills missing values with the defaults every report relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORED_SCHEMA = T.StructType(
    [
        T.StructField("remote_addr", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("query_string", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body_bytes_sent", T.LongType()),
        T.StructField("http_referer", T.StringType()),
        T.StructField("http_user_agent", T.StringType()),
        T.StructField("request_time", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("request_time", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

VIEW_COLUMNS = [f.name for f in VIEW_SCHEMA.fields]

# Default name of the temporary view the analysis rows are registered under.
VIEW_NAME = "access_logs"

# Raw collector lines: one JSON object per line, as landed by the collector.
JSON_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)
