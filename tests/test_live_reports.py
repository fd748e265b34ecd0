"""Live reports against the same reports in batch, over stored and streamed rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from logtally.operators.view import analysis_view
from logtally.plans.tables import table
from logtally.schema import JSON_LINE_SCHEMA, STORED_COLUMNS
from logtally.sources.json_logs import read_json_log
from logtally.sources.parquet_store import read_store, write_store
from logtally.sources.versions import add_rows
from logtally.streaming import json_stream as js
from logtally.streaming import live_reports as live
from tests.conftest import rows_of

NOW = "2026-03-03 00:00:00"


def test_equal_to_batch_across_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="logtally-live-")
    log, lines = table(spark, sf001, "access_log"), table(spark, sf001, "json_lines")
    write_store(log, f"{work}/store")
    for part in (0, 1):
        half = lines.where(F.col("line_id") % 2 == part).select(*(f.name for f in JSON_LINE_SCHEMA.fields))
        half.write.parquet(f"{work}/landing/lines-{part}")
        for _ in range(2):  # a restart without new lines changes nothing
            parsed = js.parse_stream(js.json_line_stream(spark, f"{work}/landing"))
            live.start_live_reports(parsed, f"{work}/store", f"{work}/figures", f"{work}/ckpt", now=NOW, trigger={"availableNow": True}).awaitTermination()
    both = log.select(*STORED_COLUMNS).unionByName(read_json_log(lines))
    assert rows_of(read_store(spark, f"{work}/store")) == rows_of(both)
    want = rows_of(live.report_measures(analysis_view(both), NOW))
    assert {r[0] for r in want} == set(live.REPORTS) - {"suspicious_ips"} | {r[0] for r in want if r[0] == "suspicious_ips"}
    assert rows_of(live.current_figures(spark, f"{work}/figures")) == want

    add_rows(read_json_log(lines), f"{work}/store", "live-0", write_store)  # a replayed batch
    assert read_store(spark, f"{work}/store").count() == both.count()


def test_items_and_names(spark, sf001):
    view = analysis_view(table(spark, sf001, "access_log"))
    hours = {r.item for r in live.report_measures(view, NOW, ["hourly_stats"]).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {r.item for r in live.report_measures(view, NOW, ["hourly_stats"]).collect()} == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "2026-03-02 23:00:00" in hours
    assert live.report_measures(view, NOW, []).count() == 0
    with pytest.raises(ValueError, match="unknown reports: busiest"):
        live.start_live_reports(view, "store", "figures", "checkpoint", ["top_ips", "busiest"])


def test_reports_keep_only_what_they_read(spark, sf001, monkeypatch):
    work = tempfile.mkdtemp(prefix="logtally-live-")
    table(spark, sf001, "json_lines").select(*(f.name for f in JSON_LINE_SCHEMA.fields)).write.parquet(f"{work}/landing/lines")
    kept, measured = [], live.report_measures
    filled = lambda: len(spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before = filled()
    monkeypatch.setattr(live, "report_measures", lambda view, now, names: kept.append((filled() - before, {*view.columns})) or measured(view, now, names))
    parsed = js.parse_stream(js.json_line_stream(spark, f"{work}/landing"))
    live.start_live_reports(parsed, f"{work}/store", f"{work}/figures", f"{work}/ckpt", now=NOW, trigger={"availableNow": True}).awaitTermination()
    assert kept == [(1, {*live.REPORT_COLUMNS})] and not {"referer", "city", "request_time"} & {*live.REPORT_COLUMNS}
    assert rows_of(live.current_figures(spark, f"{work}/figures")) == rows_of(measured(analysis_view(read_store(spark, f"{work}/store")), NOW, None))
