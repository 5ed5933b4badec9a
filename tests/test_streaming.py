"""Streaming headcount and streaming extract ingest equal their batch forms."""

from __future__ import annotations

import datetime as dt
import os

from monthwise.operators import membership as mem
from monthwise.sources import extracts as ex
from monthwise.streaming import extracts as stream_extracts
from monthwise.streaming import headcount as stream_headcount
from tests.compare import diff

CONTRIB = "member_id long, period string, status string, age int, employer_id long, received_at timestamp_ntz"
MEMBERS = "member_id long, sex string, citizenship string, birth_year int, registered_at timestamp_ntz"


def test_headcount_stream_with_late_rows_and_restart(spark, scratch):
    t = dt.datetime(2026, 1, 5)
    rounds = [
        [(1, "202512", "A", 30, 1, t), (2, "202512", ".", 30, 1, t), (3, "202512", "X", 30, 1, t)],
        [(1, "202512", "A", 30, 2, t), (4, "202512", "A", 30, 1, t)],
        # two years late, a copy, and a second employer
        [(5, "202312", "A", 30, 1, t), (2, "202512", ".", 30, 1, t), (1, "202512", "A", 30, 3, t)],
    ]
    members = spark.createDataFrame([(1, "Karl", None, 1, t), (2, "Kona", None, 1, t), (5, None, None, 1, t)], MEMBERS)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "counts", "ckpt"))
    schema = spark.createDataFrame([], CONTRIB).schema
    for i, rows in enumerate(rounds):
        spark.createDataFrame(rows, CONTRIB).coalesce(1).write.parquet(f"{landing}/batch-{i:04d}")
        stream_headcount.start_headcount(spark, f"{landing}/*", members, out, ckpt, schema=schema).awaitTermination()
    # a restart with nothing new changes nothing
    stream_headcount.start_headcount(spark, f"{landing}/*", members, out, ckpt, schema=schema).awaitTermination()
    everything = spark.createDataFrame([r for rows in rounds for r in rows], CONTRIB)
    batch = mem.headcount(everything, members, "sex").toPandas()
    assert diff(stream_headcount.live_headcount(spark, out).toPandas(), batch) is None


def test_a_backlog_of_small_files_is_one_batch(spark, scratch):
    t = dt.datetime(2026, 1, 5)
    rows = [(m, "202512", "A", 30, 1, t) for m in range(12)]
    members = spark.createDataFrame([(1, "Karl", None, 1, t)], MEMBERS)
    df = spark.createDataFrame(rows, CONTRIB)
    df.repartition(6).write.parquet(f"{scratch}/landing/batch-0")
    q = stream_headcount.start_headcount(spark, f"{scratch}/landing/*", members, f"{scratch}/counts", f"{scratch}/ckpt",
                                         schema=df.schema, max_bytes_per_trigger=2**20)
    q.awaitTermination()
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [12]
    assert stream_headcount.live_headcount(spark, f"{scratch}/counts").groupBy().sum("members").first()[0] == 12


def test_extract_stream_equals_batch_ingest(spark, scratch):
    # made-up extract lines for the test
    files = [(1, "slack", "A1", t := dt.datetime(2026, 1, 1)), (2, "slack", "A2", t), (3, "cpi", "A3", t)]
    lines = {
        1: ["Mánuður;Slaki", "2020M01;5,0", "2020M01;6,0", "2020M02;..\r"],
        2: ["Mánuður;Slaki;auka", "2020M01;5,0"],
        3: ["﻿Mánuður;CPI;CPI án", '"2020M01";"1.000,5";"900"'],
    }
    landed = [(f, k, a, ts, i, line) for f, k, a, ts in files for i, line in enumerate(lines[f], 1)]
    schema = "file_id long, kind string, area string, fetched_at timestamp_ntz, line_no int, line string"
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for f in (1, 2, 3):
        spark.createDataFrame([r for r in landed if r[0] == f], schema).coalesce(1).write.parquet(f"{landing}/f{f}")
        stream_extracts.start_extract_ingest(spark, f"{landing}/*", out, ckpt,
                                             spark.createDataFrame([], schema).schema).awaitTermination()
    got = stream_extracts.ingested_rows(spark, out).toPandas()
    all_files = spark.createDataFrame([(f, k, a) for f, k, a, _ in files], "file_id long, kind string, area string")
    all_lines = spark.createDataFrame([(r[0], r[4], r[5]) for r in landed], "file_id long, line_no int, line string")
    assert diff(got, ex.ingest_extracts(all_files, all_lines).toPandas()) is None
    assert [r.file_id for r in stream_extracts.rejected_files(spark, out).collect()] == [2]


def test_extract_lines_are_not_broadcast(spark, scratch, monkeypatch):
    plans, ingest = [], stream_extracts.ingest_batch

    def watched(batch):
        tables = ingest(batch)
        plans.extend(t._jdf.queryExecution().executedPlan().toString() for t in tables)
        return tables

    monkeypatch.setattr(stream_extracts, "ingest_batch", watched)
    # made-up extract lines for the test
    landed = [(1, "slack", "A1", dt.datetime(2026, 1, 1), i, line) for i, line in enumerate(["Mánuður;Slaki", "2020M01;5,0"], 1)]
    df = spark.createDataFrame(landed, "file_id long, kind string, area string, fetched_at timestamp_ntz, line_no int, line string")
    df.coalesce(1).write.parquet(f"{scratch}/landing/f1")
    stream_extracts.start_extract_ingest(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ckpt", df.schema).awaitTermination()
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)
    assert stream_extracts.ingested_rows(spark, f"{scratch}/out").count() == 1
