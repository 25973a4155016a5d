"""Sequential merge semantics against a brute-force replay, and the import job on disk."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.operators import merge, rollup
from sessionbars.sources.store import BarStore

KEY = ("instrument_id", "ts_start_utc")


def _bar(inst, ts, v, src=None):
    return (inst, ts, 20250101, 0, float(v), float(v) + 1, float(v) - 1, float(v), v, 1, src)


def _replay(stored, loads):
    """Apply loads one by one to a dict of key -> list of rows (the reference semantics)."""
    state = {}
    for r in stored:
        state.setdefault((r[0], r[1]), []).append(r)
    counts = {}
    for load_id, policy, rows in loads:
        ins = upd = 0
        for r in rows:
            k = (r[0], r[1])
            if k not in state:
                state[k] = [r]
                ins += 1
            elif policy == "overwrite":
                state[k] = [r]
                upd += 1
        counts[load_id] = (len(rows), ins, upd)
    return sorted(x for v in state.values() for x in v), counts


def test_sequenced_merge_matches_replay(spark):
    # Stored bars and load batches made up for the test.
    rnd = random.Random(7)
    stored = [_bar(1, 60 * i, i) for i in range(0, 40, 2)] + [_bar(1, 0, 99)]  # one key stored twice
    loads, batch_rows = [], []
    for n in range(6):
        load_id = 100 + n
        policy = rnd.choice(["skip", "overwrite"])
        keys = sorted(rnd.sample(range(40), 12))
        rows = [_bar(1, 60 * k, 1000 * (n + 1) + k, load_id) for k in keys]
        loads.append((load_id, policy, rows))
        t = datetime.datetime(2025, 1, 1, 0, 0, n)
        batch_rows += [(load_id, t, policy, *r) for r in rows]
    store = spark.createDataFrame(stored, schemas.MINUTE_BARS)
    batches = spark.createDataFrame(batch_rows, "load_id bigint, requested_at timestamp, merge_policy string, "
                                    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MINUTE_BARS))
    for forced in (None, "skip", "overwrite"):
        seq = merge.sequenced(batches, store, forced)
        got = sorted(tuple(r) for r in merge.merged_store(store, seq).collect())
        want, counts = _replay(stored, [(n, forced or policy, rows) for n, policy, rows in loads])
        assert got == want
        got_counts = {r.load_id: (r.n_batch_keys, r.inserted, r.updated) for r in merge.merge_counts(seq).collect()}
        assert got_counts == counts


def _vendor_tables(spark, folder):
    # Made-up vendor file: 32 one-minute bars from 08:30 CT, open 100 + i.
    header = ["datetime", "open", "high", "low", "last", "volume", "# of Trades"]
    t0 = datetime.datetime(2025, 1, 1, 8, 30)
    cells = []
    for i in range(32):
        o = 100 + i
        cells.append([(t0 + datetime.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M"), str(o), str(o + 1),
                      str(o - 1), str(o + 0.5), "1", "1"])
    loads = [(1, "es_1m.csv", "ES", "America/Chicago", "skip", datetime.datetime(2025, 1, 2), header),
             (2, "es_bad.csv", "ES", "Not/AZone", "skip", datetime.datetime(2025, 1, 3), header)]
    spark.createDataFrame(loads, schemas.BAR_LOADS).write.parquet(os.path.join(folder, "bar_loads.parquet"))
    rows = [(1, "es_1m.csv", i + 2, c) for i, c in enumerate(cells)] + [(2, "es_bad.csv", 2, cells[0])]
    spark.createDataFrame(rows, schemas.LOAD_ROWS).write.parquet(os.path.join(folder, "load_rows.parquet"))
    spark.createDataFrame([], schemas.INSTRUMENTS).write.parquet(os.path.join(folder, "instruments.parquet"))
    spark.createDataFrame([], schemas.MINUTE_BARS).write.parquet(os.path.join(folder, "minute_bars.parquet"))
    spark.createDataFrame([], schemas.IMPORT_RUNS).write.parquet(os.path.join(folder, "import_runs.parquet"))


def _one_load(spark, load_id, first, values, policy="overwrite", symbol="ES"):
    """A made-up vendor load of one-minute bars from `first` on, closing at the given values."""
    header = ["datetime", "open", "high", "low", "last", "volume", "# of Trades"]
    loads = spark.createDataFrame([(load_id, f"{load_id}.csv", symbol, "America/Chicago", policy,
                                    datetime.datetime(2025, 2, load_id), header)], schemas.BAR_LOADS)
    rows = [(load_id, f"{load_id}.csv", k + 2, [(first + datetime.timedelta(minutes=k)).strftime("%Y-%m-%d %H:%M"), str(v), str(v), str(v), str(v), "1", "1"])
            for k, v in enumerate(values)]
    return loads, spark.createDataFrame(rows, schemas.LOAD_ROWS)


def _empty_store(spark, folder):
    store = BarStore(spark, folder)
    store.initialise(*(spark.createDataFrame([], s) for s in (schemas.INSTRUMENTS, schemas.MINUTE_BARS, schemas.IMPORT_RUNS, schemas.BARS_30M)))
    return store


def _content(store):
    audit = store.read("import_runs").drop("started_at_utc", "finished_at_utc")
    return [sorted(map(str, df.collect())) for df in (store.read("instruments"), store.read("minute_bars"), store.read("bars_30m"), audit)]


def test_paths_mean_what_spark_takes_them_for(spark, data_root, scratch_dir):
    from sessionbars.sources import tables
    base = os.path.join(data_root, "sf0.001")
    assert tables.minute_bars(spark, f"file:{base}").count() == tables.minute_bars(spark, base).count() > 0
    assert tables.minute_bars(spark, scratch_dir).count() == 0
    with pytest.raises(FileNotFoundError):
        tables.minute_bars(spark, os.path.join(scratch_dir, "nowhere"))


def test_rollup_conserves_volume(spark, data_root):
    from sessionbars.sources import tables
    bars = tables.minute_bars(spark, os.path.join(data_root, "odd"))
    total = bars.distinct().agg(F.sum("volume")).first()[0]
    assert rollup.rollup_30m(bars).agg(F.sum("volume")).first()[0] == total
