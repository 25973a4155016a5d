"""Days until an opening gap fills, against a forward scan."""

import os

import pytest

from sessionbars.plans import analytics


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_fill_dates_match_a_forward_scan(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    days = {}
    for r in analytics.window_metrics_daily(spark, base).orderBy("trading_date_ct_int").collect():
        days.setdefault(r.instrument_id, []).append((r.trading_date_ct_int, r.low, r.high))
    want = {}
    for g in analytics.gap_fill_daily(spark, base).where("is_included").collect():
        later = [d for d in days[g.instrument_id] if d[0] >= g.trading_date_ct_int]
        hit = next((k for k, (_, low, high) in enumerate(later) if g.gap_direction == "flat" or low is not None and (
            low <= g.prev_close if g.gap_direction == "up" else high >= g.prev_close)), None)
        want[g.instrument_id, g.trading_date_ct_int] = (None if hit is None else later[hit][0], hit, len(later) - 1 if hit is None else hit)
        assert (hit == 0) == g.filled_in_rth
    got = {tuple(r[:2]): tuple(r[5:]) for r in analytics.gap_days_to_fill(spark, base).collect()}
    assert want and got == want
