"""Price profiles and trailing distributions against plain counting."""

import math
import os

from sessionbars.operators import bars as bar_ops
from sessionbars.plans import analytics
from sessionbars.sources import tables


def test_profile_matches_plain_counting(spark, data_root):
    base, days = os.path.join(data_root, "odd"), {}
    for b in analytics.rollup_30m(spark, base).where("session is not null").collect():
        if math.isfinite(b.high) and math.isfinite(b.low):
            days.setdefault((b.instrument_id, b.trading_date_ct_int, b.session), []).append(b)
    want = {}
    for key, bars in days.items():
        found = {}
        for price in {p for b in bars for p in (b.low, b.high)}:
            periods = sorted({(b.period_index, b.tpo) for b in bars if b.low <= price <= b.high})
            if periods:
                found[price] = (len(periods), " ".join(t for _, t in periods))
        most = max((n for n, _ in found.values()), default=0)
        want |= {(*key, p): (n, letters, n == most) for p, (n, letters) in found.items()}
    rows = analytics.market_profile_daily(spark, base).collect()
    assert want and {tuple(r[:4]): tuple(r[4:]) for r in rows} == want and len(rows) == len(want)


def test_trailing_quantiles_are_within_one_percent_of_their_rank(spark, data_root):
    base, values = os.path.join(data_root, "sf0.1"), {}
    for b in bar_ops.session_tag_bars(tables.minute_bars(spark, base)).where("session is not null").collect():
        month = b.trading_date_ct_int // 10000 * 12 + b.trading_date_ct_int // 100 % 100 - 1
        values.setdefault((b.instrument_id, b.session), {}).setdefault(month, []).append((b.high - b.low, float(b.volume)))
    rows = analytics.trailing_bar_distribution(spark, base).collect()
    assert len(rows) == sum(len(months) for months in values.values())
    for r in rows:
        until = r.trading_month // 100 * 12 + r.trading_month % 100 - 1
        covered = [v for m, found in values[r.instrument_id, r.session].items() if until - 12 < m <= until for v in found]
        assert r.n_bars == len(covered)
        for k, name in enumerate(("range", "volume")):
            ranked = sorted(v[k] for v in covered)
            for label, q in (("median", 0.5), ("p90", 0.9), ("p99", 0.99)):
                off, at = math.ceil(0.01 * len(ranked)), q * (len(ranked) - 1)
                assert ranked[max(0, math.ceil(at - off))] <= r[f"{label}_{name}"] <= ranked[min(len(ranked) - 1, math.floor(at + off))]
