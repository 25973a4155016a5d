"""Vendor record rules: headers, time formats, validation order, cadence and first issues."""

import datetime

import pytest
from pyspark.sql import functions as F

from sessionbars.operators import ingest

HEADER = ["datetime", "open", "high", "low", "last", "volume", "# of Trades"]


def _loads(spark, rows):
    return spark.createDataFrame(
        rows, "load_id bigint, file_name string, symbol string, input_timezone string, merge_policy string, "
              "requested_at timestamp, header array<string>")


def _records(spark, rows):
    return spark.createDataFrame(rows, "load_id bigint, file_name string, line int, cells array<string>")


T0 = datetime.datetime(2025, 1, 1)


def test_header_synonyms_and_missing(spark):
    # Submitted loads made up for the test.
    loads = _loads(spark, [
        (1, "a.csv", "ES", "America/Chicago", "skip", T0, HEADER),
        (2, "b.csv", "ES", "America/Chicago", "skip", T0, ["datetime", "open", "high", "low", "close", "volume"]),
        (3, "c.csv", "ES", "America/Chicago", "skip", T0, [" DateTime ", "o", "h", "l", "close", "vol", "#_of_trades",
                                                          "Close"]),
    ])
    r = {x.load_id: x for x in ingest.header_resolve(loads).collect()}
    assert (r[1].time_pos, r[1].close_pos, r[1].trades_pos, r[1].missing) == (0, 4, 6, "")
    assert r[2].missing == "trades_count"
    assert r[3].close_pos == 7  # the later of two cells that normalise alike


def test_preflight_reasons(spark):
    loads = _loads(spark, [
        (1, "a.csv", "ES", "Not/AZone", "skip", T0, HEADER),
        (2, "a.csv", "ES", "America/Chicago", "replace", T0, HEADER),
        (3, "a.txt", "ES", "America/Chicago", "skip", T0, HEADER),
        (4, "a.CSV", "ES", "America/Chicago", "overwrite", T0, HEADER),
    ])
    from sessionbars.functions import text
    r = {x.load_id: x.reason for x in ingest.load_preflight(loads, text.valid_zone_names(spark)).collect()}
    assert r == {1: "bad_timezone", 2: "bad_merge_policy", 3: "bad_file_name", 4: None}


def test_time_formats_and_rejections(spark):
    # Vendor records made up for the test, one per rule.
    loads = _loads(spark, [(1, "a.csv", "ES", "America/Chicago", "skip", T0, HEADER)])
    cells = [
        ["2025-01-02 08:30", "100", "101", "99", "100.5", "10", "7"],       # ok, local
        ["1/2/2025 8:31:05", "100", "101", "99", "100.5", "10.9", "7"],     # unpadded m/d/Y with seconds
        ["20250102 08:32", "100", "101", "99", "100.5", "-0.5", "7"],       # compact date, volume truncates to 0
        [" 1735828380 ", "100", "101", "99", "100.5", "10", "7"],           # epoch seconds
        ["2025-01-02T08:34", "100", "101", "99", "100.5", "10", "7"],       # ISO T is bad
        ["2025-01-02 08:35", "100", "101", "99", "100.5", "10", ""],        # blank trades
        ["2025-01-02 08:36", "4,512.25", "101", "99", "100.5", "10", "7"],  # thousands separator
        ["2025-01-02 08:37", "100", "101", "99", "nan", "10", "7"],         # non-finite close
        ["2025-01-02 08:38", "100", "98", "99", "100.5", "10", "7"],        # high below low
        ["2025-01-02 08:39", "100", "101", "99", "100.5", "-1", "7"],       # negative volume
        ["2025-03-09 02:30", "100", "101", "99", "100.5", "10", "7"],       # spring-forward gap
        ["2025-02-30 08:30", "100", "101", "99", "100.5", "10", "7"],       # no such date
        ["2025-01-02 08:40", "100", "101", "99"],                          # too few cells
    ]
    recs = _records(spark, [(1, "a.csv", i + 2, c) for i, c in enumerate(cells)])
    chk = ingest.LoadChecks(spark, loads, recs)
    acc = {r.line: r for r in chk.accepted.collect()}
    rej = {r.line: r.reason for r in chk.rejects.collect()}
    assert acc[2].ts_utc == 1735828200 and acc[2].volume == 10
    assert acc[3].ts_utc == 1735828265 and acc[3].volume == 10
    assert acc[4].volume == 0
    assert acc[5].ts_utc == 1735828380 and acc[5].local_time is None
    assert acc[12].ts_utc is None and acc[12].local_time is not None
    assert rej == {6: "bad timestamp", 7: "missing trades_count", 8: "bad open", 9: "bad close/last",
                   10: "high must be >= low", 11: "volume must be >= 0", 13: "bad timestamp",
                   14: "missing close/last"}
    parsed = {r.line: r for r in chk.parsed.collect()}
    assert parsed[12].is_nonexistent and parsed[5].kind == "epoch" and parsed[6].kind == "bad"
    out = {r.load_id: r for r in chk.outcomes.collect()}
    assert out[1].failure_code == "nonexistent_time"


def test_cadence_upper_median(spark):
    acc = spark.createDataFrame([(1, 0), (1, 60), (1, 180), (2, 0), (2, 60), (2, 120), (3, 60)],
                                "load_id bigint, ts_utc bigint")
    r = {x.load_id: x for x in ingest.cadence_check(acc).collect()}
    assert (r[1].median_gap_s, r[1].passes) == (120, False)
    assert (r[2].median_gap_s, r[2].passes) == (60, True)
    assert (r[3].n_instants, r[3].median_gap_s, r[3].passes) == (1, None, False)


def test_cadence_gaps_cross_bucket_edges(spark):
    ts = list(range(0, 3 * 3600, 60)) + [3 * 3600 + 600]
    acc = spark.createDataFrame([(1, t) for t in ts], "load_id bigint, ts_utc bigint")
    gaps = sorted(r.gap for r in ingest.consecutive_gaps(acc, "load_id", bucket_seconds=3600).collect())
    brute = sorted(b - a for a, b in zip(ts, ts[1:]))
    assert gaps == brute


def test_first_issues_of_dead_load(spark):
    loads = _loads(spark, [(1, "a.csv", "ES", "America/Chicago", "skip", T0, HEADER)])
    recs = _records(spark, [(1, "a.csv", line, ["", "1", "1", "1", "1", "1", "1"]) for line in range(2, 3000)])
    chk = ingest.LoadChecks(spark, loads, recs)
    r = chk.reject_counts().first()
    assert r.all_rejected and r.row_count_read == 2998 and r.row_count_rejected == 2998
    lines = r.first_issues.split("\n")
    assert lines == [f"line {n}: missing timestamp" for n in range(2, 12)]
