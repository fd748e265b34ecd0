"""Streams: the parsed stream equals the batch reader across a stop and restart."""

import tempfile

from pyspark.sql import functions as F

from logtally.plans.tables import table
from logtally.schema import JSON_LINE_SCHEMA
from logtally.sources.json_logs import read_json_log
from logtally.sources.parquet_store import read_store
from logtally.streaming import json_stream as js
from tests.conftest import rows_of

NOW = "2026-03-03 00:00:00"
ONCE = {"availableNow": True}


def _land(lines, landing, part):
    lines.select(*[f.name for f in JSON_LINE_SCHEMA.fields]).write.parquet(f"{landing}/lines-{part}")


def test_stream_to_parquet_survives_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="logtally-stream-")
    lines = table(spark, sf001, "json_lines")
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    files = table(spark, sf001, "log_files")

    def run():
        src = js.recent_files_only(js.json_line_stream(spark, f"{work}/landing"), files, NOW, None)
        q = js.start_parquet_sink(js.parse_stream(src), f"{work}/sink", f"{work}/ckpt", ONCE)
        q.awaitTermination()

    _land(lines.where(F.col("line_id") <= cut), f"{work}/landing", 0)
    run()
    run()
    _land(lines.where(F.col("line_id") > cut), f"{work}/landing", 1)
    run()
    assert rows_of(read_store(spark, f"{work}/sink")) == rows_of(read_json_log(lines))


def test_live_hourly_figures_equal_batch(spark, sf001):
    from logtally.operators.traffic import hourly_stats
    from logtally.operators.view import analysis_view

    work = tempfile.mkdtemp(prefix="logtally-hourly-")
    lines = table(spark, sf001, "json_lines")
    _land(lines.where("line_no % 2 = 0"), f"{work}/landing", 0)
    for part in (1, 2):
        src = js.json_line_stream(spark, f"{work}/landing")
        js.start_hourly_rollup(js.parse_stream(src), f"{work}/state", f"{work}/ckpt", ONCE).awaitTermination()
        if part == 1:
            _land(lines.where("line_no % 2 = 1"), f"{work}/landing", 1)
    live = js.hourly_from_rollup(spark, f"{work}/state")
    batch = hourly_stats(analysis_view(read_json_log(lines)), NOW, days=10_000)
    assert rows_of(live) == rows_of(batch)


def test_json_texts_parse_back_to_the_rows(spark, sf001):
    from logtally.schema import STORED_SCHEMA

    rows = read_json_log(table(spark, sf001, "json_lines"), keep=["line_id"])
    events = js.to_json_events(rows)
    back = events.select("line_id", F.from_json("value", STORED_SCHEMA).alias("r")).select("line_id", "r.*")
    assert rows_of(back) == rows_of(rows)
