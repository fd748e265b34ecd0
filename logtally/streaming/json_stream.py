"""Follow collector JSON lines as a stream, store them and keep reports current.

Lines land as Parquet batches of ``(line_id, file_id, line_no, written_at,
message)`` under a landing folder (any sub-folder, matched by a glob).  The
stream applies the file-age rule with a stream-static semi join on the file
list, parses every line with the same code as the batch reader, and sends
lines that do not parse to a quarantine sink with their text.

Exactly-once output: file sinks keep their own commit log next to the
data, and every ``foreachBatch`` writer stores a micro-batch under its batch
id with overwrite, so a batch replayed after a restart replaces itself.
Reports read back from those folders are therefore the same after any
number of stops and restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.expressions import is_error, utc_hour_start
from logtally.operators import traffic
from logtally.operators.view import analysis_view
from logtally.schema import JSON_LINE_SCHEMA, PARTITION_COLUMNS, STORED_COLUMNS
from logtally.session import instant, to_utc_datetime
from logtally.sources.json_logs import json_quarantine, read_json_log
from logtally.sources.parquet_store import STORE_CODEC

FLUSH_INTERVAL = "300 seconds"


def json_line_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The landed collector lines as a streaming DataFrame, oldest files first.

    A batch takes all that has landed, unless ``max_bytes_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(JSON_LINE_SCHEMA).option("latestFirst", "false")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.parquet(f"{landing.rstrip('/')}/*")


def recent_files_only(lines: DataFrame, files: DataFrame, now=None, max_file_age: int | None = 86400) -> DataFrame:
    """Drop lines of files known to be last written more than ``max_file_age`` seconds before ``now``.

    Lines of files that ``files`` does not list, such as ones created while
    a stream runs, stay.
    """
    if max_file_age is None:
        return lines
    cutoff = instant(to_utc_datetime(now) - timedelta(seconds=max_file_age))
    stale = files.where(F.col("modified_at") < cutoff).select("file_id")
    return lines.join(stale, "file_id", "left_anti")


def parse_stream(lines: DataFrame) -> DataFrame:
    """Parsed rows (``line_id`` plus the stored columns) of a stream of collector lines."""
    return read_json_log(lines, keep=["line_id"])


def start_quarantine(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write lines that do not parse, with their text and reason, to a Parquet sink."""
    bad = json_quarantine(lines, keep=["line_id", "file_id", "line_no"])
    return _start(bad.writeStream.format("parquet").option("checkpointLocation", checkpoint), path, trigger)


def _start(writer, path: str | None, trigger: dict | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"processingTime": FLUSH_INTERVAL}))
    return writer.start(path) if path is not None else writer.start()


def start_parquet_sink(parsed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write parsed rows to Parquet partitioned by event hour (a late line lands in its own hour).

    Files are zstd-compressed like the batch store.  The default trigger
    flushes every 300 s.
    """
    rows = parsed.select(*STORED_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", STORE_CODEC)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    return _start(writer, path, trigger)


def to_json_events(parsed: DataFrame) -> DataFrame:
    """Each parsed event as ``(line_id, value)``, value being one JSON object of the stored columns."""
    return parsed.select(
        "line_id",
        F.to_json(F.struct(*STORED_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"),
    )


def start_json_sink(parsed: DataFrame, text_path: str, keyed_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Emit events as JSON texts to a text sink, and keyed by ``line_id`` to Parquet.

    Both are written per micro-batch under the batch id, so a replayed batch
    replaces its own output.
    """
    events = to_json_events(parsed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("value").write.mode("overwrite").text(f"{text_path}/batch={batch_id}")
        batch.write.mode("overwrite").parquet(f"{keyed_path}/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, None, trigger)


# ----------------------------------------------------------- live reports


def start_hourly_rollup(parsed: DataFrame, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-hour partial figures for :func:`hourly_from_rollup`, late lines included.

    Each micro-batch stores its per-hour counts and its distinct (hour,
    address) pairs; no watermark is needed, since nothing is kept in
    streaming state and a line however late updates its own hour.
    """
    rows = analysis_view(parsed.select(*STORED_COLUMNS)).select(
        utc_hour_start("timestamp").alias("hour"), "ip", "bytes_sent", "status"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour").agg(
            F.count(F.lit(1)).alias("request_count"),
            F.sum("bytes_sent").alias("total_bytes"),
            F.count_if(is_error(F.col("status"))).alias("error_count"),
        )
        counts.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        pairs = batch.where(F.col("ip").isNotNull()).select("hour", "ip").distinct()
        pairs.write.mode("overwrite").parquet(f"{state}/visitors/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, None, trigger)


def hourly_from_rollup(spark: SparkSession, state: str) -> DataFrame:
    """Current hourly figures from the stored partials: exact counts and distinct visitors."""
    counts = spark.read.parquet(f"{state}/counts").groupBy("hour").agg(
        F.sum("request_count").alias("request_count"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.sum("error_count").alias("error_count"),
    )
    visitors = spark.read.parquet(f"{state}/visitors").groupBy("hour").agg(
        F.count_distinct("ip").alias("unique_ips")
    )
    return (
        counts.join(visitors, "hour", "left")
        .select(
            "hour",
            F.col("request_count").cast("bigint").alias("request_count"),
            F.coalesce("unique_ips", F.lit(0)).cast("bigint").alias("unique_ips"),
            "total_bytes",
            F.col("error_count").cast("bigint").alias("error_count"),
            (F.col("request_count") / F.lit(3600.0)).alias("peak_rps"),
        )
        .orderBy("hour")
    )


def start_window_rows(parsed: DataFrame, state: str, checkpoint: str, now=None, hours: int = 1,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the analysis rows of the trailing window, per micro-batch, for the live reports.

    The window's lower bound is taken when each micro-batch runs (from
    ``now``, or the current time when ``now`` is None), so a long-running
    stream keeps only recent rows; the reports apply their own bound again
    when they read.
    """
    rows = analysis_view(parsed.select(*STORED_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        start = instant(to_utc_datetime(now) - timedelta(hours=hours))
        batch.where(F.col("timestamp") >= start).write.mode("overwrite").parquet(f"{state}/rows/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, None, trigger)


def window_rows(spark: SparkSession, state: str) -> DataFrame:
    from logtally.schema import VIEW_SCHEMA

    return spark.read.schema(VIEW_SCHEMA).parquet(f"{state}/rows")


def suspicious_from_rows(spark: SparkSession, state: str, now=None, threshold: int = 100) -> DataFrame:
    """Current heavy and suspicious clients of the last hour from the kept window rows."""
    return traffic.suspicious_ips(window_rows(spark, state), now, threshold)


def realtime_from_rows(spark: SparkSession, state: str, now=None, hours: int = 1) -> DataFrame:
    """Current one-row realtime summary from the kept window rows."""
    return traffic.realtime_stats(window_rows(spark, state), now, hours)
