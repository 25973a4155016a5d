"""Load outcomes and ordered merges against a plain-Python replay of the loads, on real tables."""

import os

import pyarrow.parquet as pq
import pytest

from sessionbars.plans import loads as load_plans
from test_ingest_bruteforce import FIELDS, expected, positions


def _replay(base, zones):
    loads = sorted(pq.read_table(os.path.join(base, "bar_loads.parquet")).to_pylist(),
                   key=lambda r: (r["requested_at"], r["load_id"]))
    records = pq.read_table(os.path.join(base, "load_rows.parquet")).to_pylist()
    by_load = {}
    for r in records:
        by_load.setdefault(r["load_id"], []).append(r)
    instruments = {r["symbol"]: r["instrument_id"] for r in pq.read_table(os.path.join(base, "instruments.parquet"))
                   .to_pylist()}
    next_id = max(instruments.values(), default=0)
    for sym in sorted({ld["symbol"] for ld in loads} - set(instruments), key=lambda s: s.encode()):
        next_id += 1
        instruments[sym] = next_id
    store = {}
    for r in pq.read_table(os.path.join(base, "minute_bars.parquet")).to_pylist():
        store.setdefault((r["instrument_id"], r["ts_start_utc"]), []).append(r)
    outcomes, counts, batches = {}, {}, []
    for ld in loads:
        pre_ok = (ld["input_timezone"] in zones and ld["merge_policy"] in ("skip", "overwrite")
                  and ld["file_name"].lower().endswith(".csv") and len(positions(ld["header"])) == len(FIELDS))
        if not pre_ok:
            outcomes[ld["load_id"]] = "failed"
            continue
        acc = []
        for r in sorted(by_load.get(ld["load_id"], []), key=lambda r: r["line"]):
            verdict, value = expected(ld, r["cells"], zones)
            if verdict == "accept":
                acc.append((r["line"], value))
        if not acc or any(v[0] is None for _, v in acc):
            outcomes[ld["load_id"]] = "failed"
            continue
        instants = sorted({v[0] for _, v in acc})
        gaps = sorted(b - a for a, b in zip(instants, instants[1:]))
        if len(instants) < 2 or gaps[len(gaps) // 2] != 60:
            outcomes[ld["load_id"]] = "failed"
            continue
        outcomes[ld["load_id"]] = "success"
        batch = {}
        for line, v in acc:
            batch.setdefault(v[0], v)  # lowest line wins
        inst = instruments[ld["symbol"]]
        batches.append((ld["load_id"], inst, batch))
        ins = upd = 0
        for ts, v in batch.items():
            k = (inst, ts)
            if k not in store:
                ins += 1
                store[k] = [v]
            elif ld["merge_policy"] == "overwrite":
                upd += 1
                store[k] = [v]
        counts[ld["load_id"]] = (len(batch), ins, upd)
    return outcomes, counts, store, batches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_and_merge_counts_match_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    plan = load_plans.LoadPlan(spark, base)
    outcomes, counts, store, _ = _replay(base, set(plan.checks.zones))
    got_outcomes = {r.load_id: r.status for r in plan.checks.outcomes.collect()}
    assert got_outcomes == outcomes
    from sessionbars.operators import merge
    got_counts = {r.load_id: (r.n_batch_keys, r.inserted, r.updated)
                  for r in merge.merge_counts(plan.sequenced()).collect()}
    assert got_counts == counts
    merged = merge.merged_store(plan.store, plan.sequenced())
    got_keys = {(r.instrument_id, r.ts_start_utc): 0 for r in merged.select("instrument_id", "ts_start_utc").collect()}
    assert set(got_keys) == set(store)
    got_rows = merged.groupBy("instrument_id", "ts_start_utc").count().collect()
    assert {(r.instrument_id, r.ts_start_utc): r["count"] for r in got_rows} == {k: len(v) for k, v in store.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlap_pairs_match_pairwise_comparison(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    plan = load_plans.LoadPlan(spark, base)
    _, _, _, batches = _replay(base, set(plan.checks.zones))
    want = {}
    for i, (a, inst_a, rows_a) in enumerate(batches):
        for b, inst_b, rows_b in batches[i + 1:]:
            shared = set(rows_a) & set(rows_b) if inst_a == inst_b else set()
            if shared:
                differing = sum(1 for t in shared if rows_a[t][1:] != rows_b[t][1:])
                want[(a, b)] = (inst_a, len(shared), differing)
    from sessionbars.operators import merge
    got = {(r.first_load_id, r.second_load_id): (r.instrument_id, r.n_shared, r.n_differing)
           for r in merge.load_overlap_pairs(plan.batches).collect()}
    assert got == want
