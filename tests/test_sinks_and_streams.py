"""Sinks round-trip exactly; snapshots replace only their day; streams resume without loss or double counting."""

from __future__ import annotations

import datetime as dt
import tempfile


import compare
from wardflow.streaming import occupancy, weather


def scratch() -> str:
    return tempfile.mkdtemp(prefix="wardflow-run-")


def _payload(fetch_id, city, start, n, fetched, value):
    arrays = [[float(value)] * n for _ in range(8)]
    return (fetch_id, city, 51.0, 0.0, start, start + n * 86400, 86400, arrays, fetched)


def test_occupancy_stream_counts_once_and_takes_late_maxima(spark):
    root = scratch()
    orgs = spark.createDataFrame([(1, "R"), (2, "R"), (3, None)], "org_key bigint, region_name string")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = occupancy.FACT_SCHEMA
    row = lambda d, o, m, v: (d, 0, o, 1, "T", None, m, v)
    waves = [
        [row(d1, 1, "beds_open", 100.0), row(d1, 1, "beds_occupied", 80.0), row(d2, 2, "beds_open", 50.0)],
        [row(d1, 1, "beds_occupied", 90.0), row(d1, 2, "rsv_beds_occupied", 1.0), row(d1, 3, "beds_open", 10.0),
         row(d1, 9, "beds_open", 99.0)],
        [row(d1, 1, "beds_open", 100.0), row(d1, 1, "beds_occupied", 80.0)],
    ]
    src, state, result, ckpt = (f"{root}/{p}" for p in ("src", "state", "result", "ckpt"))
    for w in waves:
        spark.createDataFrame(w, schema).write.mode("append").parquet(src)
        occupancy.start_occupancy_stream(spark, src, orgs, state, result, ckpt).awaitTermination()
    got = {(r.date, r.region_name): r for r in occupancy.read_region_occupancy(spark, result).collect()}
    assert set(got) == {(d1, "R"), (d1, None), (d2, "R")}
    r = got[(d1, "R")]
    assert (r.Region_Beds_Open, r.Region_Beds_Occupied, r.Count_Trusts_Reporting) == (100.0, 90.0, 2)
    assert r.Region_Occupancy_Rate == 0.9
    assert got[(d2, "R")].Region_Beds_Occupied is None and got[(d2, "R")].Region_Occupancy_Rate is None
