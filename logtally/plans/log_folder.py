"""Folders of raw log files, text and JSON together, as stored rows.

See :mod:`logtally.sources.log_files` for how a file's name decides its layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.adhoc import custom_sql
from logtally.operators.geo import geo_enrich
from logtally.operators.view import default_start, parse_start_time
from logtally.plans.ingest import to_stored_schema
from logtally.schema import STORED_COLUMNS
from logtally.session import instant, staged
from logtally.sources.json_logs import read_json_log
from logtally.sources.log_files import JSON_LINES, log_file_lines, parsed_text
from logtally.sources.parquet_store import write_store


def stored_lines(lines: DataFrame, layouts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Those of the lines ``file_name, layout, line`` that parse: ``file_name``, ``raw_line`` and the stored columns."""
    keys = ["file_name", "raw_line"]
    text = to_stored_schema(parsed_text(lines, layouts), tuple(keys))
    collected = lines.where(F.col("layout") == JSON_LINES).select("file_name", F.col("line").alias("raw_line"), F.col("line").alias("message"))
    return text.unionByName(read_json_log(collected, keep=keys))


def stored_log_files(spark: SparkSession, root: str, layouts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Parsable lines of all files below ``root``: ``file_name``, ``raw_line`` and the stored columns."""
    return stored_lines(log_file_lines(spark, root, layouts), layouts)


def search_log_files(spark: SparkSession, root: str, filters: dict, layouts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Original lines whose stored columns equal every value in ``filters``, with those columns.

    Text is compared exactly and null never matches.  A name that is not a
    stored column raises ``ValueError`` before any file is read.
    """
    unknown = sorted(set(filters) - set(STORED_COLUMNS))
    if unknown:
        raise ValueError(f"not stored columns: {', '.join(unknown)}")
    rows = stored_log_files(spark, root, layouts)
    for name, value in filters.items():
        rows = rows.where(F.col(name) == (instant(value) if name == "timestamp" and value is not None else F.lit(value)))
    return rows


def sql_log_folder(spark: SparkSession, root: str, sql: str, params: list | None = None, layouts: list[tuple[str, str]] | None = None) -> DataFrame:
    """The result of a SELECT over all parsable lines below ``root``.

    The statement sees them as ``raw_logs``, with ``file_name``, ``raw_line``
    and the stored columns, and takes ``params`` for its ``?`` marks.  The
    files are read in place; nothing is converted or written.
    """
    return custom_sql(spark, stored_log_files(spark, root, layouts), sql, params, "raw_logs")


def convert_log_folder(
    spark: SparkSession,
    root: str,
    networks: DataFrame,
    store: str,
    start: str | None = None,
    now=None,
    overwrite: bool = False,
    layouts: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Convert all files below ``root`` into the hour-partitioned store and return the rows added.

    Takes requests from ``start`` on, by default 30 days before ``now``, and
    places their addresses by ``networks``.  Appends unless ``overwrite``.
    """
    since = instant(default_start(now) if start is None else parse_start_time(start))
    rows = stored_log_files(spark, root, layouts).select(*STORED_COLUMNS).where(F.col("timestamp") >= since)
    placed = geo_enrich(staged(rows, "parsed"), networks)
    write_store(placed, store, mode="overwrite" if overwrite else "append")
    return placed
