"""Reports kept current over a store that a stream adds to.

Every micro-batch is added to the store as a version of its own, named after the
stream and the batch, so a batch that is replayed after a restart is not stored
twice.  The chosen reports are then computed again over the trailing week, which
is all that is read or kept besides the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import traffic
from logtally.operators.view import analysis_view, trailing_window
from logtally.schema import PARTITION_COLUMNS, STORED_COLUMNS
from logtally.session import to_utc_datetime
from logtally.sources.parquet_store import read_store, write_store
from logtally.sources.versions import add_rows
from logtally.streaming.json_stream import FLUSH_INTERVAL

# Each report with the column that names its rows; the one-row summary has none.
REPORTS = {
    "realtime_stats": (traffic.realtime_stats, None),
    "top_paths": (traffic.top_paths, "path"),
    "top_ips": (traffic.top_ips, "ip"),
    "hourly_stats": (traffic.hourly_stats, "hour"),
    "status_distribution": (traffic.status_distribution, "status_code"),
    "top_countries": (traffic.top_countries, "country"),
    "suspicious_ips": (traffic.suspicious_ips, "ip"),
}

# All that these reports read of the analysis view.
REPORT_COLUMNS = ["ip", "path", "status", "bytes_sent", "user_agent", "country", "timestamp", *PARTITION_COLUMNS]


def _chosen(reports: list[str] | None) -> list[str]:
    unknown = sorted(set(reports or []) - set(REPORTS))
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}; there are {', '.join(REPORTS)}")
    return list(REPORTS) if reports is None else list(dict.fromkeys(reports))


def report_measures(view: DataFrame, now=None, reports: list[str] | None = None) -> DataFrame:
    """``report, item, measure, value``: the chosen reports' figures, one in each row.

    ``item`` is the report's key as text (hours in UTC), '' for the summary.
    """
    found, now = None, to_utc_datetime(now)
    for name in _chosen(reports):
        build, key = REPORTS[name]
        report = build(view, now)
        figures = [f for f, kind in report.dtypes if kind in ("bigint", "double") and f != key]
        item = F.lit("") if key is None else F.col(key).cast("string")
        if key == "hour":
            hour = F.timestamp_seconds(F.unix_seconds("hour"))
            item = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), hour.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
        cells = F.array(*(F.struct(F.lit(f).alias("measure"), F.col(f).cast("double").alias("value")) for f in figures))
        rows = report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(cells))
        found = rows if found is None else found.unionByName(rows)
    return found if found is not None else view.sparkSession.createDataFrame([], "report string, item string, measure string, value double")


def start_live_reports(
    parsed: DataFrame,
    store: str,
    figures: str,
    checkpoint: str,
    reports: list[str] | None = None,
    now=None,
    stream: str = "live",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add parsed rows to an hour-partitioned store and keep the chosen reports over all of it current.

    ``stream`` names the stream within the store; it must stay the same as long
    as ``checkpoint`` does.  :func:`current_figures` reads the reports.  An
    unknown report raises ``ValueError`` before any row is read.
    """
    names = _chosen(reports)
    spark = parsed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, store, f"{stream}-{batch_id}", write_store)
        recent = trailing_window(analysis_view(read_store(spark, store)), now, days=7)
        recent = recent.select(*REPORT_COLUMNS).persist()  # read once for all reports
        recent.count()  # fills it; else each report starts a pass of its own to do so
        report_measures(recent, now, names).coalesce(1).write.mode("overwrite").parquet(f"{figures}/batch={batch_id}")
        recent.unpersist()

    writer = parsed.select(*STORED_COLUMNS).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": FLUSH_INTERVAL})).start()


def current_figures(spark: SparkSession, figures: str) -> DataFrame:
    """The reports as of the newest batch: ``report, item, measure, value``."""
    every = spark.read.schema("report string, item string, measure string, value double, batch long").parquet(figures)
    newest = every.agg(F.max("batch").alias("_newest"))
    return every.join(F.broadcast(newest), F.col("batch") == F.col("_newest")).select("report", "item", "measure", "value")
