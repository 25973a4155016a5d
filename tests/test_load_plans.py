"""Jobs over vendor loads read and order the delivered bars once, however often they use them."""

import datetime
import os

import pytest

from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.functions import text
from sessionbars.operators import merge
from sessionbars.plans import loads

HEADER = ["Time", "Open", "High", "Low", "Last", "Volume", "# of Trades"]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def base(spark, scratch_dir):
    """Two made-up loads of an instrument; the second corrects a bar of the first and one that was stored."""
    first, second = (datetime.datetime(2025, 1, 8, h) for h in (1, 2))
    start = 1736204400
    bar = (1, start, 20250107, 1020, 5.0, 6.0, 4.0, 5.0, 10, 2, None)
    cells = {1: [(start + 60 * i, 7) for i in range(1, 4)], 2: [(start + 60 * i, 8) for i in range(3)]}
    rows = {
        "instruments": [{"instrument_id": 1, "symbol": "AB", "tz_exchange": "America/Chicago"}],
        "minute_bars": [bar],
        "bar_loads": [{"load_id": n, "symbol": "AB", "file_name": f"{n}.csv", "input_timezone": "UTC", "merge_policy": "overwrite",
                       "requested_at": at, "header": HEADER} for n, at in ((1, first), (2, second))],
        "load_rows": [{"load_id": n, "file_name": f"{n}.csv", "line": k + 2, "cells": [f" {t}\t", *[str(p)] * 4, "1", "1"]}
                      for n, found in cells.items() for k, (t, p) in enumerate(found)]}
    for name, found in rows.items():
        spark.createDataFrame(found, schemas.SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_merging_reads_the_delivered_bars_once(spark, base):
    plan = loads.LoadPlan(spark, base)
    folder = os.path.join(base, "batches")
    plan.batches.write.parquet(folder)
    batches = spark.read.parquet(folder)
    assert _plan(merge.sequenced(batches, plan.store)).count("Relation") == 2  # the deliveries and the store


def test_corrections_are_compared_without_ordering_the_deliveries_again(spark, base):
    diff = loads.correction_diff(spark, base)
    assert "Window" not in _plan(diff)
    assert sorted((r.load_id, r.ts_start_utc - 1736204400, r.old_open, r.new_open) for r in diff.collect()) == [
        (2, 0, 5.0, 8.0), (2, 60, 7.0, 8.0), (2, 120, 7.0, 8.0)]


def test_revisions_keep_only_what_they_compare(spark, base):
    revised = loads.session_summary_revisions(spark, base)
    assert "_prev" not in revised._jdf.queryExecution().analyzed().toString()
    assert [(r.change, r.old_bar_count, r.new_bar_count, r.new_open) for r in revised.where("session = 'ON'").collect()] == [("revised", 1, 4, 8.0)]


def test_cells_of_a_record_are_trimmed_and_read_together(spark):
    cells = ["", " ", "7", " 7 ", "\t7", "7　", "  7.5\x1c ", "x y ", "é7", "-.5e1", "1e999", "nan", "7d", None]
    row = spark.createDataFrame([(cells,)], "c array<string>").select(text.strip_all("c").alias("t")).select(
        "t", text.parse_numbers("t").alias("n")).first()
    assert row.t == [c if c is None else c.strip() for c in cells]
    assert row.n == [None, None, 7.0, 7.0, 7.0, 7.0, 7.5, None, None, -5.0, None, None, None, None]


def test_cells_of_a_row_read_like_those_of_an_array(spark):
    rows = [("7", " 7 "), ("\t7", "-.5e1"), ("1e999", ""), ("nan", "7d"), ("x y ", "é7"), (".", "1-2"), ("5.", "+.5E-1")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = df.select("*", *[t.alias(f"{n}t") for n, t in zip("ab", text.strip_each([F.col("a"), F.col("b")]), strict=True)])
    df = df.select("*", *[text.finite(v).alias(f"{n}v") for n, v in zip("ab", text.parse_each([F.col("at"), F.col("bt")]), strict=True)])
    assert [(r.at, r.bt) for r in df.collect()] == [(a.strip(), b.strip()) for a, b in rows]
    assert [(r.av, r.bv) for r in df.collect()] == [(7.0, 7.0), (7.0, -5.0), (None, None), (None, None), (None, None), (None, None), (5.0, 0.05)]


def test_local_times_in_all_formats(spark):
    good = {"2024-1-2 3:04": "2024-01-02 03:04:00", "1/2/2024\t \t3:4:5": "2024-01-02 03:04:05", "20240102  23:59:59": "2024-01-02 23:59:59",
            "2024-02-29 0:00": "2024-02-29 00:00:00", "0001-01-01 00:00": "0001-01-01 00:00:00"}
    bad = ["2024-02-30 1:00", "2024-01-02 24:00", "2024-01-02 1:60", "1/2/2024 1:00:60", "0000-01-01 1:00", "1/2/0000 1:00", "00000102 1:00",
           "2024-01-02T1:00", "2024-01-02 1:00Z", "2024-01-02 1", "13/2/2024 1:00", "2024-01-02 1:00:00.5", "2024-01-02"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select(text.local_time(F.col("t")).cast("string").alias("at"))
    assert [r.at for r in df.collect()] == [*good.values(), *[None] * len(bad)]


@pytest.mark.parametrize("policy", ["skip", "overwrite"])
def test_one_policy_for_all_loads_needs_no_ordered_deliveries(spark, base, policy):
    plan = loads.LoadPlan(spark, base)
    won = merge.winning_bars(plan.bar_loads, plan.checks.accepted, plan.checks.outcomes, plan.register, policy)
    assert "ts_utc" not in "".join(line for line in _plan(won).splitlines() if "Window" in line)
    nothing = plan.store.limit(0)
    assert sorted(map(tuple, won.collect())) == sorted(map(tuple, merge.merged_store(nothing, merge.sequenced(plan.batches, nothing, policy)).collect()))
