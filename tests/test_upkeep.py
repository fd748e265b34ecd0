"""Merging and re-placing a store: same rows, fewer files, nothing lost when interrupted."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from logtally.operators.view import analysis_view
from logtally.plans import upkeep
from logtally.plans.tables import table
from logtally.session import staged
from logtally.sources import versions
from logtally.sources.parquet_store import read_store, write_store
from tests.conftest import rows_of


@pytest.fixture
def store(spark, sf001):
    """Four days of requests in three appends."""
    path = tempfile.mkdtemp(prefix="logtally-upkeep-") + "/store"
    log = table(spark, sf001, "access_log").where("day <= 4 and month = 2")
    for i in range(3):
        write_store(log.where(f"pmod(hash(timestamp), 3) = {i}"), path)
    return path


def test_compaction_keeps_rows_and_merges_once(spark, store):
    before = rows_of(read_store(spark, store))
    report = upkeep.compact_store(spark, store).collect()
    assert rows_of(read_store(spark, store)) == before
    assert sum(r.row_count for r in report) == len(before) and {r.files_after for r in report} == {1}
    assert max(r.files_before for r in report) == 3
    done = versions.versions(spark, store)
    assert {r.files_before for r in upkeep.compact_store(spark, store).collect()} == {1} and versions.versions(spark, store) == done

    hour = (report[0].day, report[0].hour)
    late = read_store(spark, store).where(f"day = {hour[0]} and hour = {hour[1]}")
    write_store(late, store)  # appended after the merge: seen at once, and merged by the next run
    expected = Counter(before) + Counter(r for r in before if r[-2:] == hour)
    assert Counter(rows_of(read_store(spark, store))) == expected
    again = {(r.day, r.hour): (r.files_before, r.files_after) for r in upkeep.compact_store(spark, store).collect()}
    assert again.pop(hour) == (2, 1) and set(again.values()) == {(1, 1)}
    assert Counter(rows_of(read_store(spark, store))) == expected


def test_files_of_about_the_target_size(spark, store):
    before = rows_of(read_store(spark, store))
    report = upkeep.compact_store(spark, store, target_bytes=6000).collect()
    assert all(r.files_after <= r.files_before for r in report) and rows_of(read_store(spark, store)) == before
    done = versions.versions(spark, store)
    upkeep.compact_store(spark, store, target_bytes=6000)
    assert versions.versions(spark, store) == done


def test_an_interrupted_run_leaves_the_old_content(spark, store, monkeypatch):
    before = rows_of(read_store(spark, store))
    real = versions.replace_files

    def killed(rows, path, files, write):
        def half(rows, folder):
            write(rows, folder)
            raise KeyboardInterrupt
        return real(rows, path, files, half)

    monkeypatch.setattr(upkeep, "replace_files", killed)
    with pytest.raises(KeyboardInterrupt):
        upkeep.compact_store(spark, store)
    assert rows_of(read_store(spark, store)) == before
    monkeypatch.undo()
    assert {r.files_after for r in upkeep.compact_store(spark, store).collect()} == {1}
    assert rows_of(read_store(spark, store)) == before


def _small_store(spark, rows):
    path = tempfile.mkdtemp(prefix="logtally-places-") + "/store"
    made = spark.createDataFrame(rows, "remote_addr string, hour int, country string, city string")
    at = F.expr("timestamp_seconds(unix_seconds(TIMESTAMP '2026-02-01 00:00:00') + hour * 3600)")
    write_store(made.withColumns({"timestamp": at, "year": F.lit(2026), "month": F.lit(2), "day": F.lit(1)}), path)
    return path


NETWORKS = "network string, country string, registered_country string, city string"


def test_archived_days_are_counted_once(spark, store):
    before = read_store(spark, store)
    days = lambda df, last: {(r.date, r.n, r.b) for r in df.where(f"date <= '{last}'").groupBy("date").agg(F.sum("request_count").alias("n"), F.sum("total_bytes").alias("b")).collect()}
    view = analysis_view(before).withColumns({"date": F.date_format("timestamp", "yyyy-MM-dd"), "request_count": F.lit(1), "total_bytes": F.col("bytes_sent")})
    want, late = days(view, "2026-02-02"), staged(before.where("day = 1").limit(3), "late")
    kept = rows_of(before.where("day > 2"))

    upkeep.archive_old_requests(spark, store, keep_days=7, now="2026-02-09 12:00:00")
    totals = upkeep.archive_old_requests(spark, store, keep_days=7, now="2026-02-10 00:00:00")
    assert days(totals, "2026-12-31") == want and rows_of(read_store(spark, store)) == kept
    rows = rows_of(totals)
    assert rows_of(upkeep.archive_old_requests(spark, store, keep_days=7, now="2026-02-10 00:00:00")) == rows
    write_store(late, store)
    again = upkeep.archive_old_requests(spark, store, keep_days=7, now="2026-02-10 00:00:00")
    assert again.agg(F.sum("request_count")).first()[0] == sum(n for _, n, _ in want) + 3 and rows_of(read_store(spark, store)) == kept
