"""Jobs over a folder of tables: one function per report or ingestion step.

Every job takes ``(spark, tables_dir)`` and keyword parameters, reads the
tables it needs from ``<tables_dir>/<table>.parquet`` and returns a lazy
DataFrame.  Reports default to ``now = DEFAULT_NOW``; pass ``now`` to report
on live data.  Jobs that write a store take its folder, or write to a new
folder under the session's checkpoint folder when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.expressions import with_time_partitions
from logtally.operators import adhoc, diagnostics, geo, latency, load, outages, rate_limits, traffic, visitors, visits
from logtally.operators import view as views
from logtally.plans import ingest
from logtally.plans.dashboard import site_dashboard as _site_dashboard
from logtally.plans.tables import DEFAULT_NOW, access_view, table
from logtally.session import shared_dir, staged, to_utc_datetime
from logtally.sources import parquet_store
from logtally.sources.json_logs import read_json_log as _read_json_log
from logtally.sources.json_logs import json_quarantine, split_request_lines

# ----------------------------------------------------------------- view


def analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_view(spark, tables_dir)


def trailing_window(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24) -> DataFrame:
    return views.trailing_window(access_view(spark, tables_dir), now, hours=hours)


def since_start_time(spark: SparkSession, tables_dir: str, start=None, now=DEFAULT_NOW) -> DataFrame:
    return views.since_start_time(table(spark, tables_dir, "access_log"), start, now)


def status_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_categories(access_view(spark, tables_dir))


def user_agent_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.user_agent_categories(access_view(spark, tables_dir))


# -------------------------------------------------------------- traffic


def realtime_stats(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 1) -> DataFrame:
    return traffic.realtime_stats(access_view(spark, tables_dir), now, hours)


def top_paths(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, limit: int = 10) -> DataFrame:
    return traffic.top_paths(access_view(spark, tables_dir), now, hours, limit)


def top_ips(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, limit: int = 10) -> DataFrame:
    return traffic.top_ips(access_view(spark, tables_dir), now, hours, limit)


def hourly_stats(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 7) -> DataFrame:
    return traffic.hourly_stats(access_view(spark, tables_dir), now, days)


def hourly_stats_approx(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 7) -> DataFrame:
    return traffic.hourly_stats(access_view(spark, tables_dir), now, days, approximate=True)


def status_distribution(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return traffic.status_distribution(access_view(spark, tables_dir), now)


def top_countries(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, limit: int = 20) -> DataFrame:
    return traffic.top_countries(access_view(spark, tables_dir), now, hours, limit)


def browser_stats(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24) -> DataFrame:
    return traffic.browser_stats(access_view(spark, tables_dir), now, hours)


def suspicious_ips(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, threshold: int = 100) -> DataFrame:
    return traffic.suspicious_ips(access_view(spark, tables_dir), now, threshold)


def abuse_report(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, threshold: int = 100) -> DataFrame:
    """The last hour's heavy clients with their suspicion flag, country and city."""
    heavy = traffic.suspicious_ips(access_view(spark, tables_dir), now, threshold)
    out = geo.abuse_geo(heavy, table(spark, tables_dir, "geo_networks"))
    return out.orderBy(F.col("request_count").desc(), F.col("ip").asc_nulls_first())


def newest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.newest_timestamp(table(spark, tables_dir, "access_log"))


def error_groups(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return traffic.error_groups(table(spark, tables_dir, "access_log"), limit)


def site_dashboard(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, threshold: int = 100) -> DataFrame:
    return _site_dashboard(access_view(spark, tables_dir), now, threshold)


# -------------------------------------------------------------- latency


def slow_paths(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, limit: int = 20,
               min_requests: int = 10) -> DataFrame:
    return latency.slow_paths(access_view(spark, tables_dir), now, hours, limit, min_requests)


def slow_paths_approx(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24,
                      min_requests: int = 10) -> DataFrame:
    return latency.slow_paths(access_view(spark, tables_dir), now, hours, None, min_requests, approximate=True)


def path_peak_hour(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24) -> DataFrame:
    return latency.path_peak_hour(access_view(spark, tables_dir), now, hours)


def path_top_status_codes(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24) -> DataFrame:
    return latency.path_top_status_codes(access_view(spark, tables_dir), now, hours)


def path_detail(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return latency.path_detail(access_view(spark, tables_dir), now, hours, path)


# The site's report-export endpoint, its slowest, examined by default.
SLOW_REQUESTS_PATH = "/api/v1/reports/export"


def slow_requests(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24,
                  path: str = SLOW_REQUESTS_PATH, threshold: float = 0.5, limit: int = 50) -> DataFrame:
    return latency.slow_requests(access_view(spark, tables_dir), path, now, hours, threshold, limit)


def slow_paths_with_context(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24,
                            limit: int = 20, min_requests: int = 10) -> DataFrame:
    return latency.slow_paths_with_context(access_view(spark, tables_dir), now, hours, limit, min_requests)


# ------------------------------------------------------------- visitors


def visitor_trend(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 7) -> DataFrame:
    return visitors.visitor_trend(access_view(spark, tables_dir), now, days)


def visitor_summary(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 7) -> DataFrame:
    return visitors.visitor_summary(access_view(spark, tables_dir), now, days)


def hourly_visitors(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return visitors.hourly_visitors(access_view(spark, tables_dir), now)


def visitor_distribution(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 7) -> DataFrame:
    return visitors.visitor_distribution(access_view(spark, tables_dir), now, days)


# ---------------------------------------------------------- diagnostics


def path_latency_stats(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_latency_stats(access_view(spark, tables_dir), now, hours, path)


def path_status_distribution(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_status_distribution(access_view(spark, tables_dir), now, hours, path)


def path_hourly_stats(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_hourly_stats(access_view(spark, tables_dir), now, hours, path)


def path_top_clients(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_top_clients(access_view(spark, tables_dir), now, hours, path)


def path_user_agents(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_user_agents(access_view(spark, tables_dir), now, hours, path)


def path_slow_requests(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_slow_requests(access_view(spark, tables_dir), now, hours, path)


def path_correlations(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_correlations(access_view(spark, tables_dir), now, hours, path)


def path_patterns(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_patterns(access_view(spark, tables_dir), now, hours, path)


def path_recommendations(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_recommendations(access_view(spark, tables_dir), now, hours, path)


def path_report(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, path: str | None = None) -> DataFrame:
    return diagnostics.path_report(access_view(spark, tables_dir), now, hours, path)


def latency_changes(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: int = 24, baseline_days: int = 7,
                    min_requests: int = 10) -> DataFrame:
    return latency.latency_changes(access_view(spark, tables_dir), now, hours, baseline_days, min_requests)


def path_outages(spark: SparkSession, tables_dir: str, min_failures: int = 2) -> DataFrame:
    return outages.path_outages(access_view(spark, tables_dir), min_failures)


def peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.peak_load(access_view(spark, tables_dir))


def rate_limit_trial(spark: SparkSession, tables_dir: str, rate: float = 1, burst: int = 5) -> DataFrame:
    return rate_limits.rate_limit_trial(access_view(spark, tables_dir), rate, burst)


def client_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return visits.client_visits(access_view(spark, tables_dir), gap_minutes)


# ------------------------------------------------------------------ geo


def geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_lookup(table(spark, tables_dir, "access_log"), table(spark, tables_dir, "geo_networks"))


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text rows with country and city resolved from the networks."""
    rows = ingest.stored_rows_from_text(table(spark, tables_dir, "access_lines"), table(spark, tables_dir, "log_files"))
    enriched = geo.geo_enrich(staged(rows, "parsed"), table(spark, tables_dir, "geo_networks"))
    return enriched.select("file_id", "line_no", "remote_addr", "country", "city")


# ------------------------------------------------------------ text logs


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "access_lines"), table(spark, tables_dir, "log_files")


def read_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_layout(*_lines(spark, tables_dir), "common")


def read_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_layout(*_lines(spark, tables_dir), "combined")


def read_combined_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_layout(*_lines(spark, tables_dir), "combinedD")


def read_combined_host_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_layout(*_lines(spark, tables_dir), "combinedCHD", extra=["scheme", "server_host"])


def read_custom_format(spark: SparkSession, tables_dir: str, layout: str = "{common} %D") -> DataFrame:
    return ingest.read_layout(*_lines(spark, tables_dir), layout)


def read_with_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_with_diagnostics(*_lines(spark, tables_dir))


def to_stored_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stored_rows_from_text(*_lines(spark, tables_dir))


def _store_path(spark: SparkSession, store: str | None, name: str) -> str:
    return store if store is not None else shared_dir(spark, name)


def convert_text_logs(spark: SparkSession, tables_dir: str, store: str | None = None, now=DEFAULT_NOW,
                      start=None, overwrite: bool = False) -> DataFrame:
    """Convert every text file, each by its own layout, into an hour-partitioned store."""
    lines, files = _lines(spark, tables_dir)
    return ingest.convert_text_logs(
        lines, files, table(spark, tables_dir, "geo_networks"), _store_path(spark, store, "store"),
        start=start, now=now, overwrite=overwrite,
    )


def convert_text_logs_flat(spark: SparkSession, tables_dir: str, store: str | None = None, now=DEFAULT_NOW,
                           start=None) -> DataFrame:
    """The same conversion written as one unpartitioned Parquet folder; returns what was written."""
    lines, files = _lines(spark, tables_dir)
    path = _store_path(spark, store, "flat-store")
    ingest.convert_text_logs(
        lines, files, table(spark, tables_dir, "geo_networks"), path, start=start, now=now, partitioned=False,
    )
    return parquet_store.read_store(spark, path)


# ----------------------------------------------------------- JSON logs


def _json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.spread_lines(table(spark, tables_dir, "json_lines"))


def read_json_log(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Stored rows of the collector's lines; broken lines go to the ``quarantine`` folder with their text."""
    lines = _json_lines(spark, tables_dir)
    json_quarantine(lines, keep=["line_id"]).write.mode("append").parquet(quarantine or shared_dir(spark, "quarantine"))
    return _read_json_log(lines, keep=["line_id"])


def split_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_request_lines(_json_lines(spark, tables_dir))


def convert_json_logs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Convert every collected JSON line into an hour-partitioned store; returns what it holds."""
    path = _store_path(spark, store, "json-store")
    ingest.convert_json_logs(_json_lines(spark, tables_dir), path, quarantine=path + "-quarantine")
    return parquet_store.read_store(spark, path)


# -------------------------------------------------------------- stores


def time_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_time_partitions(table(spark, tables_dir, "legacy_access_log"))


def load_parquet_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = tables_dir.rstrip("/")
    return parquet_store.load_parquet_logs(spark, [f"{root}/access_log.parquet", f"{root}/legacy_access_log.parquet"])


def backfill_legacy_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Backfill the older writer's rows into a partitioned store; returns the store's rows."""
    path = _store_path(spark, store, "legacy-store")
    ingest.backfill_legacy_store(table(spark, tables_dir, "legacy_access_log"), path)
    return parquet_store.read_store(spark, path)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parquet_store.table_profile(spark, f"{tables_dir.rstrip('/')}/access_log.parquet")


# -------------------------------------------------------------- ad hoc

DEFAULT_SQL = (
    "SELECT status, count(*) AS requests, count(DISTINCT ip) AS visitors "
    "FROM access_logs WHERE timestamp >= ? GROUP BY status ORDER BY requests DESC, status"
)


def custom_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL, params: list | None = None,
               now=DEFAULT_NOW) -> DataFrame:
    """A user's SELECT over the analysis view; the default counts statuses of the last day."""
    if params is None:
        from datetime import timedelta

        params = [to_utc_datetime(now) - timedelta(hours=24)]
    return adhoc.custom_sql(spark, access_view(spark, tables_dir), sql, params)


def query_log_file(spark: SparkSession, tables_dir: str, source: str = "parquet", path: str | None = None,
                   layout: str | None = None, **options) -> DataFrame:
    """Query stored or raw log rows directly.

    With ``path``, the file is read as stored Parquet when its name ends in
    ``.parquet`` (or ``source="parquet"`` is forced with a path), otherwise
    as raw text parsed by ``layout`` (default ``combined``).  Without a path,
    ``source="parquet"`` queries the folder's stored table and
    ``source="text"`` its parsed text lines.  Without options it lists the
    most frequent failing (client, status, method, path) combinations.
    """
    from logtally.sources.text_logs import read_text_log_files

    if path is not None:
        if path.endswith(".parquet") or source == "parquet-file":
            rows = spark.read.parquet(path)
        else:
            rows = read_text_log_files(spark, path, layout)
    elif source == "parquet":
        rows = table(spark, tables_dir, "access_log")
    else:
        rows = ingest.stored_rows_from_text(*_lines(spark, tables_dir))
    if not options:
        options = dict(
            columns="remote_addr, status, method, path, count(*) AS cnt" if "path" in rows.columns
            else "remote_addr, status, method, target AS path, count(*) AS cnt",
            predicate="status >= 400",
            group_by="remote_addr, status, method, " + ("path" if "path" in rows.columns else "target"),
            order_by="cnt DESC, remote_addr NULLS FIRST, status, method NULLS FIRST, path NULLS FIRST",
            limit=10,
            with_columns="remote_addr, status, method, path, cnt",
        )
    return adhoc.query_log_file(rows, **options)
