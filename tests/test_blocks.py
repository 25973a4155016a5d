"""Windows put together from blocks of minutes, against one-minute bars."""

import os

import pytest

from sessionbars import schemas
from sessionbars.functions.windows import DayWindow
from sessionbars.operators import analyses, bars as bar_ops, blocks, presence
from sessionbars.operators.blocks import Span
from sessionbars.plans import analytics
from sessionbars.sources import tables
from sessionbars.sources.store import input_bytes


def test_blocks_cover_a_window_once():
    for start, end in ((510, 524), (1020, 1019), (1439, 0), (511, 959)):
        covered = [m for size, place in Span(1, "x", start, end).blocks() for m in range(size * place, size * (place + 1))]
        assert covered == list(range((start - 1020) % 1440, (end - 1020) % 1440 + 1))
    assert len(Span(1, "x", 511, 959).blocks()) < 18
    with pytest.raises(ValueError, match="runs over the end"):
        Span(1, "x", 1000, 1030).blocks()


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_sweep_equals_range_breaks_of_each_length(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    bars, got = tables.minute_bars(spark, base), {}
    for r in analytics.opening_range_sweep(spark, base).collect():
        got[r.instrument_id, r.range_minutes] = tuple(r)[2:]
    assert len(got) == 449 * bars.select("instrument_id").distinct().count()
    for n in (1, 37, 449):
        daily = analyses.range_break_daily(bars, DayWindow("X", 510 + n, 959), DayWindow("Y", 510, 509 + n))
        for r in analyses.range_break_summary(daily).collect():
            assert got[r.instrument_id, n] == (r.days_in_range, r.total_days_evaluated, r.break_up_count, r.break_down_count,
                                               r.break_either_count, r.break_both_count, r.no_break_count)


def test_tasks_grow_in_number_with_the_stored_bars(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "bars")
    rows = [(k % 50, 1738335600 + 60 * k, 20250131, 540, 5., 5., 5., 5., 1, 1, None) for k in range(5000)]
    spark.createDataFrame(rows, schemas.MINUTE_BARS).write.parquet(path)
    bars = spark.read.parquet(path)
    monkeypatch.setattr(bar_ops, "PART_BYTES", input_bytes(bars) // 40)
    for derived in (blocks.block_bars, presence.present_minutes):
        assert "RepartitionByExpression [instrument_id" in (plan := derived(bars)._jdf.queryExecution().analyzed().toString())
        assert int(plan.split("RepartitionByExpression [")[1].split("], ")[1].split()[0]) >= 40
