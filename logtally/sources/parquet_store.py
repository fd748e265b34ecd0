"""The Parquet store: writing it, and loading files written by different writers.

The store holds the 17 stored columns.  Partitioned stores use Hive-style
``year=/month=/day=/hour=`` folders with integer values; since the read
schema types those columns as integers, ``month=01`` and ``month=1`` name
the same month.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

import logging

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.expressions import with_time_partitions
from logtally.schema import PARTITION_COLUMNS, STORED_COLUMNS, STORED_SCHEMA, VIEW_COLUMNS, VIEW_NAME
from logtally.sources.versions import current_files, read_files, versions


_log = logging.getLogger("logtally")


def conform_to_stored(df: DataFrame, fill: dict | None = None) -> DataFrame:
    """Select the stored columns by name, cast to the stored types; missing ones NULL.

    ``fill`` gives literal values for columns the input lacks (for instance
    ``{"country": ""}``).  Extra input columns are dropped.  Casts are
    ``try_cast``: a value that does not fit (a 64-bit status beyond the
    INT range) becomes NULL instead of failing the job.
    """
    fill = fill or {}
    present = set(df.columns)
    cols = []
    for f in STORED_SCHEMA.fields:
        if f.name in present:
            same = df.schema[f.name].dataType == f.dataType
            cols.append((F.col(f.name) if same else F.col(f.name).try_cast(f.dataType)).alias(f.name))
        elif f.name in fill:
            cols.append(F.lit(fill[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store this package wrote (flat or partitioned) with the stored schema.

    Where files of the store were replaced, only the current ones are read.
    """
    if versions(spark, path):
        files = [r.file for r in current_files(spark, path).select("file").collect()]  # as many as Spark lists to read them
        return read_files(spark, path, files, STORED_SCHEMA).select(*STORED_COLUMNS)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def load_parquet_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Load stored logs from several roots, each in its own writer's layout, as one table.

    Each root is read with its own schema and aligned to the stored
    columns by name (wider integer types are narrowed, unknown columns
    dropped, missing ones NULL); the roots are then unioned.
    """
    frames = [conform_to_stored(spark.read.parquet(p)) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Read schema for files of unknown writers: the stored columns with status
# widened to 64 bits, so that files holding either width can be read.
_WIDE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType() if f.name == "status" else f.dataType)
        for f in STORED_SCHEMA.fields
        if f.name not in PARTITION_COLUMNS
    ]
)


def load_skipping_bad_files(spark: SparkSession, root: str, report: bool = True) -> DataFrame:
    """Every readable Parquet file under ``root``, recursively, as stored rows.

    Unreadable files are skipped (``ignoreCorruptFiles``).  With ``report``
    their footers are checked first, in parallel, and the skipped files are
    logged as a warning (see :func:`unreadable_files` for them as a
    DataFrame).  Recursive listing drops partition folders, so year, month,
    day and hour are derived again from ``timestamp``.
    """
    if report:
        bad = unreadable_files(spark, root).collect()
        if bad:
            shown = "; ".join(f"{r.path} ({r.error})" for r in bad[:20])
            more = f" and {len(bad) - 20} more" if len(bad) > 20 else ""
            _log.warning("skipping %d unreadable Parquet file(s) under %s: %s%s", len(bad), root, shown, more)
    return _read_tree(spark, root, skip_corrupt=True)


def load_mixed_store(spark: SparkSession, root: str) -> DataFrame:
    """A store in which several writers left their files side by side, as stored rows.

    Columns are matched by name in every file, so folders may be padded
    (``month=02``) or missing and ``status`` may have 32 or 64 bits.  What a
    writer lacks is null; year, month, day and hour follow ``timestamp``.
    A file that cannot be read fails the job.
    """
    return _read_tree(spark, root, skip_corrupt=False)


def _read_tree(spark: SparkSession, root: str, skip_corrupt: bool) -> DataFrame:
    df = (
        spark.read.schema(_WIDE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreCorruptFiles", str(skip_corrupt).lower())
        .parquet(root)
    )
    return conform_to_stored(with_time_partitions(df))


def _footer_check(batches):
    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        errors = []
        for path in pdf["path"]:
            try:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as handle:
                    pq.ParquetFile(handle).metadata
                errors.append(None)
            except Exception as exc:  # any failure means the file cannot be read
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame({"path": pdf["path"], "error": errors})


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Parquet files under ``root`` whose footer cannot be read, with the error.

    The file list comes from Spark's own listing (file contents are not
    read); the footers are checked in parallel on the executors.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path")
    )
    checked = listing.mapInPandas(_footer_check, "path string, error string")
    return checked.where(F.col("error").isNotNull())


# Column chunks are compressed with zstd: on access-log text it stores about a quarter less than
# Spark's default snappy, at no measurable cost in write time.
STORE_CODEC = "zstd"


def write_store(
    df: DataFrame, path: str, mode: str = "append", partitioned: bool = True, compression: str = STORE_CODEC
) -> None:
    """Write stored rows to a store; ``mode`` is ``append`` (never replaces) or ``overwrite``.

    Rows are rebalanced on the hour columns before writing: adaptive
    execution hashes them to tasks by hour, splits an hour that holds far
    more rows than the rest across several tasks, and merges small ones, so
    each task writes a few large files instead of one file per hour per
    input split.  Within a task rows are sorted by time, which gives row
    groups tight time statistics for later filters.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, got {mode!r}")
    rows = conform_to_stored(df)
    # Overwriting replaces the whole store, whatever the session's own partition mode.
    options = {"compression": compression, "partitionOverwriteMode": "static"}
    if partitioned:
        rows = rows.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "timestamp")
        rows.write.mode(mode).options(**options).partitionBy(*PARTITION_COLUMNS).parquet(path)
    else:
        rows = rows.hint("rebalance").sortWithinPartitions("timestamp")
        rows.write.mode(mode).options(**options).parquet(path)


_HOUR_DIRS = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/")


def newest_in_store(spark: SparkSession, path: str):
    """The newest stored timestamp, or None for an empty or missing store.

    In an hour-partitioned store every row sits in the folder of its own
    hour, so the newest timestamp is in the newest hour folder: that folder
    is found from the file listing Spark already holds, and only it is read.
    A flat store is scanned (the timestamp column only).
    """
    try:
        store = read_store(spark, path)
        files = store.inputFiles()
    except Exception as exc:  # a store that does not exist yet is empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if not files:
        return None
    hours = [tuple(int(x) for x in m.groups()) for m in (_HOUR_DIRS.search(f) for f in files) if m]
    if len(hours) == len(files):
        y, mo, d, h = max(hours)
        store = store.where(
            (F.col("year") == y) & (F.col("month") == mo) & (F.col("day") == d) & (F.col("hour") == h)
        )
    micros = store.agg(F.unix_micros(F.max("timestamp"))).first()[0]  # a collected timestamp would be in local time
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def _day_key(d) -> int:
    return d.year * 10_000 + d.month * 100 + d.day


def read_recent_partitions(spark: SparkSession, path: str, start_day: date | str | None = None, now=None) -> DataFrame:
    """Rows of a partitioned store from ``start_day`` onward; older partitions are never opened.

    ``start_day`` defaults to 30 days before ``now`` (the current time when
    omitted).  The condition is stated on the partition columns alone, so
    Spark prunes the folders while listing them.
    """
    if start_day is None:
        from logtally.operators.view import default_start

        start_day = default_start(now).date()
    if isinstance(start_day, str):
        start_day = date.fromisoformat(start_day)
    if isinstance(start_day, datetime):
        start_day = start_day.astimezone(timezone.utc).date()
    key = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
    return read_store(spark, path).where(key >= F.lit(_day_key(start_day)))


# Session setting that holds when a view was last defined.
_REFRESHED = "logtally.refreshed."


def register_view(spark: SparkSession, path: str, name: str = VIEW_NAME) -> DataFrame:
    """Define (or replace) the analysis view ``name`` over the store at ``path``."""
    from logtally.operators.view import analysis_view

    view = analysis_view(read_store(spark, path))
    view.createOrReplaceTempView(name)
    spark.conf.set(_REFRESHED + name, datetime.now(timezone.utc).isoformat())
    return spark.table(name)


def refresh_view(spark: SparkSession, path: str, name: str = VIEW_NAME) -> DataFrame:
    """List the store's files again and replace the view so newly written data shows."""
    spark.catalog.refreshByPath(path)
    return register_view(spark, path, name)


def table_profile(spark: SparkSession, path: str | None, name: str = VIEW_NAME) -> DataFrame:
    """One row describing the analysis view over a store.

    Row count comes from one aggregate over the store; the file list is the
    one Spark already holds after listing the store, so no file is opened
    twice.  ``path=None`` (or a store with no files) describes an empty table.
    """
    refreshed = datetime.fromisoformat(spark.conf.get(_REFRESHED + name, None) or datetime.now(timezone.utc).isoformat())
    view_types = [f.dataType.simpleString() for f in _view_fields()]
    files: list[str] = []
    if path is not None:
        try:
            store = read_store(spark, path)
            files = sorted(store.inputFiles())
        except Exception as exc:  # a missing or empty folder is an empty table
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    exists = bool(files)
    if exists:
        counted = store.agg(F.count(F.lit(1)).alias("row_count"))
    else:
        counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
    return counted.select(
        F.lit(exists).alias("table_exists"),
        "row_count",
        F.array(*[F.lit(c) for c in VIEW_COLUMNS] if exists else []).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(t) for t in view_types] if exists else []).cast("array<string>").alias("column_types"),
        F.lit(len(files)).cast("bigint").alias("file_count"),
        F.array(*[F.lit(f) for f in files[:3]]).cast("array<string>").alias("sample_files"),
        F.lit(path).cast("string").alias("data_dir"),
        F.lit(refreshed).alias("last_refresh"),
    )


def _view_fields():
    from logtally.schema import VIEW_SCHEMA

    return VIEW_SCHEMA.fields


__all__ = [
    "conform_to_stored",
    "read_store",
    "write_store",
    "load_parquet_logs",
    "load_skipping_bad_files",
    "load_mixed_store",
    "unreadable_files",
    "read_recent_partitions",
    "register_view",
    "refresh_view",
    "table_profile",
    "VIEW_NAME",
]
