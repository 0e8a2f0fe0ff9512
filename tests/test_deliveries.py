"""Delivery sessions and the admission of files."""

from __future__ import annotations

import datetime
import random

from feeds_builder import DEFAULTS
from pyspark.sql import functions as F

from orderproof.plans import admission
from orderproof.sources.feeds import FEED_COLUMNS
from orderproof.sources.store import TableStore
from orderproof.streaming.sessions import stream_delivery_sessions

START = datetime.datetime(2026, 3, 1)


def feed(spark, name, rows):
    """Valid rows with changed values, a file and an arrival time each."""
    columns = FEED_COLUMNS[name]
    data = [(*{**DEFAULTS[name], **values}.values(), file, at) for values, file, at in rows]
    schema = ", ".join(f"{c} string" for c in columns) + ", feed_file string, received_at timestamp"
    return spark.createDataFrame(data, schema)


def test_sessions_equal_a_grouping_of_the_whole_table(spark, tmp_path):
    rng = random.Random(3)
    arrivals = [(f"f{rng.randrange(4)}", START + datetime.timedelta(minutes=rng.randrange(0, 6000, 20))) for _ in range(120)]
    for name in FEED_COLUMNS:
        feed(spark, name, []).write.parquet(f"{tmp_path}/landing/{name}")

    def land(rows):
        table = feed(spark, "raw_orders", [({}, file, at) for file, at in rows])
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing/raw_orders")
        return stream_delivery_sessions(spark, f"{tmp_path}/landing", f"{tmp_path}/out", max_files=1).collect()

    # Arrivals land out of order, so the second part joins sessions of the first.
    for part in (arrivals[:60], arrivals[60:]):
        found = land(part)
    expected = []
    for file, at in sorted(arrivals, key=lambda row: row[1]):
        if not expected or at - expected[-1][-1][1] > datetime.timedelta(hours=1):
            expected.append([])
        expected[-1].append((file, at))
    assert {tuple(row) for row in found} == {
        ("raw_orders", own[0][1], own[-1][1], len(own), len({file for file, _ in own})) for own in expected
    }


def test_bad_files_are_held_back_whole(spark, tmp_path):
    rows = {name: [({}, "good", START)] for name in FEED_COLUMNS}
    rows["raw_orders"] += [({"order_id": f"O{at}"}, "edge", START) for at in range(2, 51)]
    rows["raw_orders"] += [({"order_id": "O51", "order_date": "soon", "order_status": "?"}, "edge", START)]
    rows["raw_orders"] += [({"order_id": "O90"}, "bad", START), ({"order_id": "O91", "customer_id": None}, "bad", START)]
    raw = {name: feed(spark, name, own) for name, own in rows.items()}
    for name, table in raw.items():
        table.write.parquet(f"{tmp_path}/in/{name}")
        raw[name] = spark.read.parquet(f"{tmp_path}/in/{name}")
    verdicts, run = admission.admission_run(spark, raw, str(tmp_path / "out"))
    orders = {tuple(row)[1:] for row in verdicts.where("feed = 'raw_orders'").collect()}
    assert orders == {("good", 1, 0, True), ("edge", 50, 1, True), ("bad", 2, 1, False)}
    assert run.store.current("mart_orders").count() == 51
    refused = TableStore(spark, f"{tmp_path}/out/admission").current("refused_raw_orders")
    assert sorted(row.order_id for row in refused.collect()) == ["O90", "O91"]
    assert refused.columns == raw["raw_orders"].columns
    assert run.tables["raw_orders"].where(F.col("feed_file") == "bad").isEmpty()
