"""Ingestion jobs: text and JSON logs into the stored table, backfills, resumes.

Text lines arrive with the file they came from; each file names its layout.
The distinct layouts (a handful of short strings) are read once to build the
parse expression, and every line is then parsed in one pass by its own
file's layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.expressions import target_path, target_query, with_time_partitions
from logtally.operators.geo import geo_enrich
from logtally.operators.view import default_start, parse_start_time
from logtally.schema import STORED_COLUMNS
from logtally.session import ensure_checkpoint_dir, instant, to_utc_datetime, staged
from logtally.sources.json_logs import json_quarantine, read_json_log
from logtally.sources.parquet_store import conform_to_stored, read_store, write_store
from logtally.sources.text_logs import parse_by_file_layout, parsed_only

READ_COLUMNS = [
    "file_id",
    "line_no",
    "remote_addr",
    "timestamp",
    "method",
    "target",
    "protocol",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "duration",
]


def text_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("kind") == "text").select("file_id", "file_name", "layout")


def _layouts(files: DataFrame) -> list[str]:
    # A handful of distinct layout strings, read to compile the parser.
    return sorted(r["layout"] for r in text_files(files).select("layout").distinct().collect() if r["layout"])


def parse_text_lines(lines: DataFrame, files: DataFrame, layouts: list[str] | None = None) -> DataFrame:
    """Every text line with its file's name and layout and the parse struct ``p``.

    ``layouts`` restricts the parse to files of those layouts; by default
    every layout in ``files`` is used.
    """
    tf = text_files(files)
    if layouts is None:
        layouts = _layouts(files)
    else:
        tf = tf.where(F.col("layout").isin(layouts))
    joined = spread_lines(lines).join(tf, "file_id")
    return parse_by_file_layout(joined, layouts)


def spread_lines(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread lines that arrive in fewer splits than the cluster has cores.

    A gzip file, or a table written as one row group, reads as a single
    split and would be parsed by one task.  Such input is dealt round-robin
    to ``min_partitions`` tasks (default: the default parallelism) and
    sorted by file within each, so consecutive lines share a layout and its
    compiled pattern.  Input that already has enough splits is left alone,
    so large inputs pay no extra shuffle.
    """
    spark = lines.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target).sortWithinPartitions("file_id")


def read_layout(lines: DataFrame, files: DataFrame, layout: str, extra: list[str] | None = None) -> DataFrame:
    """Parsable lines of the files whose layout is ``layout``, as typed fields."""
    parsed = parsed_only(parse_text_lines(lines, files, [layout]), ["file_id", "line_no"])
    cols = list(READ_COLUMNS)
    if extra:
        cols = cols[:5] + list(extra) + cols[5:]
    return parsed.select(*cols)


def read_with_diagnostics(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of every text file, with a parse-error flag, its text and its file."""
    parsed = parse_text_lines(lines, files)
    ok = F.col("p.ok")
    return parsed.select(
        "file_id",
        "line_no",
        "file_name",
        F.col("line").alias("raw_line"),
        (~ok).alias("parse_error"),
        F.col("p.remote_addr").alias("remote_addr"),
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.status").alias("status"),
    )


# Divisors turning a logged duration into seconds.
DURATION_UNITS = {"ms": 1_000, "us": 1_000_000, "s": 1}


def to_stored_schema(
    parsed: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no"), duration_unit: str = "ms"
) -> DataFrame:
    """Map parsed fields (columns of the parse struct) to the 17 stored columns.

    ``request_time`` is the logged duration in seconds, the duration being
    read as milliseconds unless ``duration_unit`` says ``us`` (Apache's
    ``%D``) or ``s``; country and city are '' until geo enrichment.
    """
    if duration_unit not in DURATION_UNITS:
        raise ValueError(f"duration_unit must be one of {sorted(DURATION_UNITS)}, got {duration_unit!r}")
    out = parsed.select(
        *keys,
        F.col("remote_addr"),
        F.col("timestamp"),
        F.col("method"),
        target_query(F.col("target")).alias("query_string"),
        target_path(F.col("target")).alias("path"),
        F.col("protocol"),
        F.col("status"),
        F.col("body_bytes_sent"),
        F.col("http_referer"),
        F.col("http_user_agent"),
        (F.col("duration") / DURATION_UNITS[duration_unit]).alias("request_time"),
        F.lit("").alias("country"),
        F.lit("").alias("city"),
    )
    return with_time_partitions(out).select(*keys, *STORED_COLUMNS)


def stored_rows_from_text(lines: DataFrame, files: DataFrame, duration_unit: str = "ms") -> DataFrame:
    """Every parsable text line as stored columns, keyed by file_id and line_no."""
    fields = parsed_only(parse_text_lines(lines, files), ["file_id", "line_no"])
    return to_stored_schema(fields, duration_unit=duration_unit)


def _start_moment(start, now):
    if start is None:
        return default_start(now)
    if isinstance(start, str):
        return parse_start_time(start)
    return to_utc_datetime(start)


def converted_text_rows(
    lines: DataFrame, files: DataFrame, networks: DataFrame | None, start=None, now=None, duration_unit: str = "ms"
) -> DataFrame:
    """Parsable text lines from ``start`` on, with country and city from the networks."""
    rows = stored_rows_from_text(lines, files, duration_unit).where(F.col("timestamp") >= instant(_start_moment(start, now)))
    rows = rows.select(*STORED_COLUMNS)
    if networks is not None:
        # The rows are read for their addresses and again for the join, so they are parsed into a staged table.
        rows = geo_enrich(staged(rows, "parsed"), networks)
    return rows


def convert_text_logs(
    lines: DataFrame,
    files: DataFrame,
    networks: DataFrame | None,
    store: str,
    start=None,
    now=None,
    overwrite: bool = False,
    partitioned: bool = True,
    duration_unit: str = "ms",
) -> DataFrame:
    """Convert text lines into the store and return the rows this run adds.

    Appends by default (new files never replace existing ones); replaces the
    whole store only with ``overwrite``.  The returned rows are read from the
    staged parse, not parsed again.
    """
    rows = converted_text_rows(lines, files, networks, start, now, duration_unit)
    write_store(rows, store, mode="overwrite" if overwrite else "append", partitioned=partitioned)
    return rows


def newest_stored(spark: SparkSession, store: str):
    """The newest timestamp of a store, or None when it holds nothing."""
    from logtally.sources.parquet_store import newest_in_store

    return newest_in_store(spark, store)


def convert_incremental(
    lines: DataFrame,
    files: DataFrame,
    networks: DataFrame | None,
    store: str,
    now=None,
) -> DataFrame:
    """Resume a conversion after a stop, appending only what the store lacks.

    With M the newest stored timestamp, the run appends the converted rows
    after M, plus the rows at M minus (as a multiset) those already stored
    at M, so a request in the last stored second is neither lost nor stored
    twice.  An empty store starts 30 days before ``now``.  The stored rows
    at M are checkpointed before the append, so the returned rows stay
    exactly what was written.
    """
    spark = lines.sparkSession
    newest = newest_stored(spark, store)
    if newest is None:
        return convert_text_logs(lines, files, networks, store, start=None, now=now)
    m = instant(newest)
    converted = converted_text_rows(lines, files, networks, start=newest, now=now)
    after = converted.where(F.col("timestamp") > m)
    ensure_checkpoint_dir(spark)
    stored_at_m = read_store(spark, store).where(F.col("timestamp") == m).checkpoint()
    at_m = converted.where(F.col("timestamp") == m).exceptAll(stored_at_m)
    rows = after.unionByName(at_m)
    write_store(rows, store, mode="append")
    return rows


def convert_json_logs(lines: DataFrame, store: str, quarantine: str | None = None) -> DataFrame:
    """Convert collector JSON lines into the partitioned store; return the rows added.

    Lines that are not JSON objects or whose time does not parse are
    written to ``quarantine`` with their text when it is given.
    """
    rows = read_json_log(lines)
    write_store(rows, store, mode="append")
    if quarantine is not None:
        json_quarantine(lines, keep=["line_id", "file_id", "line_no"]).write.mode("append").parquet(quarantine)
    return rows


def backfill_legacy_store(legacy: DataFrame, store: str) -> DataFrame:
    """Move an older writer's rows into the partitioned store in the stored schema.

    Rows need a timestamp; status is narrowed to INT, extra columns are
    dropped, country and city are '' (stored without geo data) and the
    partition columns are the UTC parts of ``timestamp``.  Appends.
    """
    rows = with_time_partitions(legacy.where(F.col("timestamp").isNotNull()))
    rows = conform_to_stored(rows.drop("country", "city"), fill={"country": "", "city": ""})
    write_store(rows, store, mode="append")
    return rows
