"""Upkeep of an hour-partitioned store: merging small files, placing addresses anew, archiving old requests.

All replace files in one step (see :mod:`logtally.sources.versions`), so an
interrupted run neither loses nor repeats a row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.expressions import utc_date
from logtally.operators.geo import geo_enrich
from logtally.operators.view import analysis_view
from logtally.schema import PARTITION_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from logtally.session import staged, to_utc_datetime
from logtally.sources.parquet_store import STORE_CODEC, read_store, write_store
from logtally.sources.versions import current_files, read_files, replace_files, retire_files, summaries


def _rows_of(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    return read_files(spark, store, [r.file for r in files.select("file").collect()], STORED_SCHEMA)


def compact_store(spark: SparkSession, store: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge each hour's files into one, or into files of about ``target_bytes`` where it holds more.

    Returns ``year, month, day, hour, row_count, files_before, files_after``.
    Hours that have no more files than that, or whose files come from one
    earlier merge, are left as they are.
    """
    files = staged(current_files(spark, store), "files")
    merged = F.count_if(F.col("version").isNull()) == 0
    hours = files.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files_before"),
        F.greatest(F.lit(1), F.ceil(F.sum("length") / target_bytes)).alias("wanted"),
        (merged & (F.count_distinct("version") == 1)).alias("merged"),
    )
    many = hours.where((F.col("files_before") > F.col("wanted")) & ~F.col("merged"))
    old = staged(files.join(many.select(*PARTITION_COLUMNS, "wanted"), PARTITION_COLUMNS), "small-files")

    def write(rows: DataFrame, folder: str) -> None:
        piece = F.pmod(F.xxhash64("timestamp", "remote_addr", "path"), F.col("wanted"))
        dealt = rows.withColumn("_piece", piece).repartition(*PARTITION_COLUMNS, "_piece")
        dealt = dealt.sortWithinPartitions(*PARTITION_COLUMNS, "timestamp").select(*STORED_COLUMNS)
        dealt.write.option("compression", STORE_CODEC).partitionBy(*PARTITION_COLUMNS).parquet(folder)

    if old.take(1):
        wanted = old.select(*PARTITION_COLUMNS, "wanted").distinct()
        replace_files(_rows_of(spark, store, old).join(wanted, PARTITION_COLUMNS), store, old, write)
    after = current_files(spark, store).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("files_after"))
    counts = read_store(spark, store).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    found = hours.join(after, PARTITION_COLUMNS).join(counts, PARTITION_COLUMNS)
    return found.select(*PARTITION_COLUMNS, "row_count", "files_before", "files_after")


def _moved_hours(places: DataFrame, networks: DataFrame) -> DataFrame:
    """The hours of ``places`` in which an address is stored with another country or city than ``networks`` give it."""
    old = ["_country", "_city"]
    kept = places.select("remote_addr", *PARTITION_COLUMNS, F.col("country").alias("_country"), F.col("city").alias("_city"))
    placed = geo_enrich(staged(kept, "places"), networks)
    return placed.where(~(F.struct(*old).eqNullSafe(F.struct("country", "city")))).select(*PARTITION_COLUMNS).distinct()


def refresh_store_geo(spark: SparkSession, store: str, networks: DataFrame) -> DataFrame:
    """Resolve every stored address again and return the whole store.

    Only hours in which a row's country or city changes are written again.
    One address of each city and hour is resolved first, which is enough to
    find most of them; only the other hours are searched address by address.
    """
    files = staged(current_files(spark, store), "files")
    hour_place = [*PARTITION_COLUMNS, "country", "city"]
    moved = staged(_moved_hours(_rows_of(spark, store, files).select("remote_addr", *hour_place).dropDuplicates(hour_place), networks), "moved-hours")
    unsure = staged(files.join(moved, PARTITION_COLUMNS, "left_anti"), "unsure-files")
    if unsure.take(1):
        moved = moved.union(_moved_hours(_rows_of(spark, store, unsure).select("remote_addr", *hour_place).distinct(), networks))
    stale = staged(files.join(moved, PARTITION_COLUMNS, "left_semi"), "stale-files")
    if stale.take(1):
        replace_files(geo_enrich(_rows_of(spark, store, stale), networks), store, stale, write_store)
    return read_store(spark, store)


_DAY = ["date", "path", "status", "country"]


def archive_old_requests(spark: SparkSession, store: str, keep_days: int = 7, now=None) -> DataFrame:
    """Take requests of days before ``now`` minus ``keep_days`` out of the store and return the daily totals of all that ever were.

    One row per ``date, path, status, country`` with ``request_count,
    total_bytes, total_time``.  The totals are kept beside the store and count
    from the same moment on from which the store no longer holds the requests,
    so an interrupted run neither loses nor repeats one.  Expired requests that
    arrive later are added by the next run.
    """
    first = (to_utc_datetime(now) - timedelta(days=keep_days)).date()
    day = F.make_date("year", "month", "day")
    old = staged(current_files(spark, store).where(day < F.lit(first)), "expired-files")
    if old.take(1):
        rows = analysis_view(_rows_of(spark, store, old)).withColumn("date", utc_date("timestamp").cast("string"))
        micros = F.round(F.col("request_time") * 1_000_000).cast("long")  # whole numbers add up alike in any order
        totals = rows.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("request_count"), F.sum("bytes_sent").alias("total_bytes"), F.sum(micros).alias("total_micros"))
        retire_files(store, old, "totals", totals)
    kept = summaries(spark, store, "totals", "date string, path string, status int, country string, request_count long, total_bytes long, total_micros long")
    return kept.groupBy(*_DAY).agg(F.sum("request_count").alias("request_count"), F.sum("total_bytes").alias("total_bytes"), (F.sum("total_micros") / 1_000_000).alias("total_time"))
