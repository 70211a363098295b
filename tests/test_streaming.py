"""Continuous jobs on small files written here: late rows, repeats, and a stop in the middle."""

from __future__ import annotations

import tempfile
import time

import pytest
from tablerows import rows_of, same_rows

from tableworks.plans import purchases as P
from tableworks.streaming import purchases as SP
from tableworks.streaming.sinks import run_to_end, snapshot_latest

SCHEMA = "firstName string, lastName string, state string, quantity int, revenue int, timestamp bigint"

# Made-up order lines in arrival order: repeats, a null state, a row four days late.
BATCHES = [
    [("Ana", "Lee", "CA", 2, 50, 1_600_000_000), ("Bo", "Ng", None, 6, 60, 1_600_000_100)],
    [("Ana", "Lee", "CA", 5, 25, 1_600_003_700), ("Ana", "Lee", "CA", 2, 50, 1_600_000_000)],
    [("Cy", "Ox", "TX", None, None, 1_600_400_000), ("Ana ", "Lee", "CA", -2, -20, 1_600_400_100)],
    [("Di", "Po", "WA", 9, 90, 1_600_054_000), ("Bo", "Ng", None, 1, 10, 1_600_000_200)],
]


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)


def test_restart_keeps_every_row_once(spark, landing):
    src, sink, ck = f"{landing}/in", f"{landing}/out", f"{landing}/ck"
    for rows in BATCHES[:2]:
        _land(spark, src, rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_to_end(SP.start_order_statistics(SP.purchase_stream(spark, src, 1), sink, ck, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    snapshot = f"{landing}/snapshot"
    snapshot_latest(spark, sink, list(P.CUSTOMER), snapshot)
    for rows in BATCHES[2:]:
        _land(spark, src, rows)
    run_to_end(SP.start_order_statistics(SP.purchase_stream(spark, src, 1), sink, ck))
    expected = rows_of(P.order_statistics(_all_rows(spark)))
    assert same_rows(rows_of(SP.customer_results(spark, sink)), expected)
    assert same_rows(rows_of(SP.customer_results(spark, sink, snapshot=snapshot)), expected)


def test_stop_in_the_middle(spark, landing):
    src, sink, ck = f"{landing}/in", f"{landing}/out", f"{landing}/ck"
    for rows in BATCHES:
        _land(spark, src, rows)
    query = SP.start_loyalty_points(SP.purchase_stream(spark, src, 1), sink, ck, trigger="0 seconds")
    deadline = time.time() + 120
    while (query.lastProgress or {}).get("batchId", -1) < 1 and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    run_to_end(SP.start_loyalty_points(SP.purchase_stream(spark, src, 1), sink, ck))
    assert same_rows(rows_of(SP.customer_results(spark, sink)), rows_of(P.loyalty_points(_all_rows(spark))))


def test_late_rows_and_repeats(spark, landing):
    src = f"{landing}/in"
    for rows in BATCHES:
        _land(spark, src, rows)
    hourly_sink, hourly_ck = f"{landing}/h", f"{landing}/hck"
    run_to_end(SP.start_hourly_revenue(SP.purchase_stream(spark, src, 1), hourly_sink, hourly_ck))
    assert same_rows(rows_of(SP.hourly_results(spark, hourly_sink)), rows_of(P.hourly_revenue(_all_rows(spark))))
    dedup_sink, dedup_ck = f"{landing}/d", f"{landing}/dck"
    run_to_end(SP.start_distinct_purchases(SP.purchase_stream(spark, src, 1), dedup_sink, dedup_ck))
    assert same_rows(rows_of(SP.distinct_results(spark, dedup_sink)), rows_of(P.distinct_purchases(_all_rows(spark))))
    # Copies merge inside each task before the shuffle (checked on the same plan run as a batch).
    plan = SP.line_sightings(_all_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_one_state_lookup_per_distinct_line(spark, landing):
    _land(spark, f"{landing}/in", [row for rows in BATCHES for row in rows])
    query = SP.start_distinct_purchases(SP.purchase_stream(spark, f"{landing}/in"), f"{landing}/out", f"{landing}/ck")
    run_to_end(query)
    lookups = sum(s["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for s in p["stateOperators"])
    assert lookups == P.distinct_purchases(_all_rows(spark)).count()


def test_attendance_layout_files(spark, landing):
    from tableworks.plans.attendance import load_attendance
    from tableworks.streaming import attendance as SA

    raw_schema = "schoolId string, date string, schoolYear string, enrolled int, present int, absent int, released int, layout string"
    # Made-up attendance rows: each layout's date pattern, an impossible day, an empty date, a repeat.
    rows = [
        ("01M015", "20061005", "20062007", 200, 190, 10, 0, "2006"),
        ("01M015", "20130230", "20122013", 210, 200, 10, 0, "2006"),
        ("02K100", "09/15/2016", "20162017", 300, 280, 20, 1, "2015"),
        ("02K100", "", "20162017", None, None, None, None, "2015"),
        ("03X200", "20181204", None, 50, 45, 5, 0, "2018"),
        ("03X200", "20181204", None, 50, 45, 5, 0, "2018"),
    ]
    raw = spark.createDataFrame(rows, raw_schema)
    folders = {layout: f"{landing}/{layout}" for layout in ("2006", "2015", "2018")}
    for layout, folder in folders.items():
        cols = [c for c in ("schoolId", "date", "schoolYear", "enrolled", "present", "absent", "released")
                if not (layout == "2018" and c == "schoolYear")]
        raw.filter(raw.layout == layout).select(*cols).coalesce(1).write.option("header", True).csv(folder)
    sink, ck = f"{landing}/out", f"{landing}/ck"
    run_to_end(SA.start_attendance_load(SA.layout_csv_stream(spark, folders), sink, ck))
    assert same_rows(rows_of(SA.loaded_attendance(spark, sink)), rows_of(load_attendance(raw)))
