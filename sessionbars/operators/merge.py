"""Applying load batches to the bar store in submission order, without a driver loop.

Loads apply one after another by (requested_at, load_id), but the effect of that
sequence on one bar key only depends on the loads that deliver the key. So every
question is answered by a window over (instrument_id, ts_start_utc) ordered by load
order: whether the key existed before a load (stored, or delivered by an earlier
load), which load wrote it last, and what it held before a correction. A key is
delivered by a handful of loads, so these windows are tiny and spread evenly even
when one instrument or one rolling file holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.functions import calendar as cal

KEY = ["instrument_id", "ts_start_utc"]
VALUES = list(schemas.BAR_VALUE_COLUMNS)
DEFAULT_TZ_EXCHANGE = "America/Chicago"


def ensure_instruments(instruments: DataFrame, bar_loads: DataFrame) -> DataFrame:
    """The instrument register after adding every load symbol not yet present (exact text).

    New ids continue from the largest existing id in ascending binary order of the
    new symbols. Running it again adds nothing.
    """
    new = bar_loads.select("symbol").distinct().join(instruments.select("symbol"), "symbol", "left_anti")
    base = instruments.agg(F.coalesce(F.max("instrument_id"), F.lit(0).cast("bigint")).alias("m")).scalar()
    # One row per new symbol: the register of contracts is small, so a global order is cheap.
    ranked = new.select("symbol", F.row_number().over(Window.orderBy("symbol")).alias("_r"))
    added = ranked.select((base + F.col("_r")).cast("bigint").alias("instrument_id"), "symbol",
                          F.lit(None).cast("string").alias("description"),
                          F.lit(DEFAULT_TZ_EXCHANGE).alias("tz_exchange"))
    return instruments.select("instrument_id", "symbol", "description", "tz_exchange").unionByName(added)


def _successful(bar_loads: DataFrame, outcomes: DataFrame, register: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("status") == "success").select("load_id")
    return (bar_loads.select("load_id", "symbol", "requested_at", "merge_policy").join(ok, "load_id", "left_semi")
            .join(register.select("symbol", "instrument_id"), "symbol"))


def load_batches(bar_loads: DataFrame, accepted: DataFrame, outcomes: DataFrame, register: DataFrame) -> DataFrame:
    """The batch of each successful load: one row per instant (lowest line), with calendar fields.

    Columns: load_id, requested_at, merge_policy, the stored bar columns (with
    source_import_id = load_id).
    """
    loads = _successful(bar_loads, outcomes, register)
    rows = accepted.where(F.col("ts_utc").isNotNull()).join(loads.select("load_id"), "load_id", "left_semi")
    first = rows.groupBy("load_id", "ts_utc").agg(*[F.min_by(c, "line").alias(c) for c in VALUES])
    b = first.join(loads, "load_id")
    return b.select(
        "load_id", "requested_at", "merge_policy", "instrument_id", F.col("ts_utc").alias("ts_start_utc"),
        cal.trading_date_int("ts_utc").alias("trading_date_ct_int"),
        cal.ct_minute_of_day("ts_utc").alias("ct_minute_of_day"),
        *VALUES, F.col("load_id").alias("source_import_id"))


def winning_bars(bar_loads: DataFrame, accepted: DataFrame, outcomes: DataFrame, register: DataFrame, policy: str) -> DataFrame:
    """The bar that each delivered key holds if all successful loads apply under one policy to an empty store.

    Under `skip` that is the first load's, under `overwrite` the last one's, and of that load the lowest line. One
    aggregation over the records finds it: each load is numbered, so that load and line compare as one integer.
    """
    order = [c if policy == "skip" else c.desc() for c in (F.col("requested_at"), F.col("load_id"))]
    # One row per submitted file, so a global order is cheap.
    loads = _successful(bar_loads, outcomes, register).select(
        "load_id", "instrument_id", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("_place"))
    rows = accepted.where(F.col("ts_utc").isNotNull()).join(loads, "load_id").withColumn("_at", F.shiftleft("_place", 32) + F.col("line"))
    won = rows.groupBy("instrument_id", F.col("ts_utc").alias("ts_start_utc")).agg(
        *[F.min_by(c, "_at").alias(c) for c in VALUES], F.min_by("load_id", "_at").alias("source_import_id"))
    return won.withColumns({"trading_date_ct_int": cal.trading_date_int("ts_start_utc"), "ct_minute_of_day": cal.ct_minute_of_day("ts_start_utc")}
                           ).select(*schemas.BAR_COLUMNS)


def sequenced(batches: DataFrame, store: DataFrame, policy: str | None = None) -> DataFrame:
    """Batch rows with their place in each key's delivery sequence.

    Adds `_present` (the key existed when the load applied), `_writes` (the load
    writes the row: a new key, or an overwrite) and `_prev` (the values the key held
    from an earlier load's write, NULL if only the original store held it).
    `policy` forces one policy for all loads; None uses each load's own.
    """
    pol = F.lit(policy) if policy else F.col("merge_policy")
    held = store.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    df = batches.join(held, KEY, "left").withColumn("_policy", pol)
    w = Window.partitionBy(*KEY).orderBy(*[F.col(c) for c in ("requested_at", "load_id")])
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_rank", F.row_number().over(w))
    present = F.col("_stored").isNotNull() | (F.col("_rank") > 1)
    df = df.withColumn("_present", present)
    df = df.withColumn("_writes", ~F.col("_present") | (F.col("_policy") == "overwrite"))
    prev = F.last(F.when(F.col("_writes"), F.struct(*VALUES)), ignorenulls=True).over(earlier)
    return df.withColumn("_prev", prev)


def merge_counts(seq: DataFrame) -> DataFrame:
    """Per successful load: distinct batch keys, keys inserted, keys updated (overwrite only)."""
    return seq.groupBy("load_id", F.col("_policy").alias("merge_policy")).agg(
        F.count(F.lit(1)).alias("n_batch_keys"),
        F.count_if(~F.col("_present")).alias("inserted"),
        F.count_if(F.col("_present") & (F.col("_policy") == "overwrite")).alias("updated"))


def last_writes(seq: DataFrame) -> DataFrame:
    """The bar that each written key holds after all loads."""
    last = Window.partitionBy(*KEY).orderBy(F.col("requested_at").desc(), F.col("load_id").desc())
    writes = seq.where("_writes").withColumn("_k", F.row_number().over(last)).where(F.col("_k") == 1)
    return writes.select(*schemas.BAR_COLUMNS)


def with_written(store: DataFrame, written: DataFrame) -> DataFrame:
    """The store with the rows of each key in `written` replaced by the row given there."""
    kept = store.join(written.select(*KEY), KEY, "left_anti")
    return kept.select(*schemas.BAR_COLUMNS).unionByName(written)


def merged_store(store: DataFrame, seq: DataFrame) -> DataFrame:
    """The store after all loads: the last write of each written key replaces its stored rows."""
    return with_written(store, last_writes(seq))


def corrections(seq: DataFrame) -> DataFrame:
    """The rows by which overwrite loads replace what a key held."""
    return seq.where(F.col("_present") & (F.col("_policy") == "overwrite"))


def correction_diff(store: DataFrame, seq: DataFrame) -> DataFrame:
    """For overwrite loads, each stored row of a key they change, with old and new values.

    The old row is the earlier load's write when there is one, else every distinct
    originally stored row of the key.
    """
    upd = corrections(seq)
    new = {c: F.col(c) for c in VALUES}

    def out(df: DataFrame, old: dict[str, Column]) -> DataFrame:
        differs = F.lit(False)
        for c in VALUES:
            differs = differs | ~old[c].eqNullSafe(new[c])
        cols = ["load_id", "instrument_id", "ts_start_utc"]
        for c in VALUES:
            cols += [old[c].alias(f"old_{c}"), new[c].alias(f"new_{c}")]
        return df.where(differs).select(*cols)

    from_loads = out(upd.where(F.col("_prev").isNotNull()), {c: F.col(f"_prev.{c}") for c in VALUES})
    # Only rows of changed keys are compared as whole rows, not the whole store.
    stored = store.join(upd.select(*KEY), KEY, "left_semi").distinct().select(*KEY, *[F.col(c).alias(f"_s_{c}") for c in VALUES])
    from_store = out(upd.where(F.col("_prev").isNull()).join(stored, KEY),
                     {c: F.col(f"_s_{c}") for c in VALUES})
    return from_loads.unionByName(from_store)


def import_bounds(batches: DataFrame) -> DataFrame:
    """Instant and trading-date bounds of each successful load's batch."""
    return batches.groupBy("load_id", "instrument_id").agg(
        F.min("ts_start_utc").alias("ts_min_utc"), F.max("ts_start_utc").alias("ts_max_utc"),
        F.min("trading_date_ct_int").alias("td_min"), F.max("trading_date_ct_int").alias("td_max"))


def late_bar_report(store: DataFrame, batches: DataFrame) -> DataFrame:
    """Per successful load: batch keys behind the newest bar already held for the instrument."""
    per_load = batches.groupBy("load_id", "requested_at", "instrument_id").agg(
        F.count(F.lit(1)).alias("n_batch_keys"), F.max("ts_start_utc").alias("_bmax"))
    stored_max = store.groupBy("instrument_id").agg(F.max("ts_start_utc").alias("_smax"))
    w = (Window.partitionBy("instrument_id").orderBy("requested_at", "load_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_load.withColumn("_lmax", F.max("_bmax").over(w)).join(stored_max, "instrument_id", "left")
    prior = prior.withColumn("prior_max_ts", F.greatest(F.col("_lmax"), F.col("_smax")))
    late = batches.select("load_id", "ts_start_utc").join(prior.select("load_id", "prior_max_ts"), "load_id") \
        .groupBy("load_id").agg(F.count_if(F.col("ts_start_utc") < F.col("prior_max_ts")).alias("n_late"))
    return prior.join(late, "load_id", "left").select(
        "load_id", "instrument_id", "prior_max_ts", "n_batch_keys",
        F.coalesce(F.col("n_late"), F.lit(0).cast("bigint")).alias("n_late"),
        (F.coalesce(F.col("n_late"), F.lit(0)).cast("double") / F.col("n_batch_keys")).alias("late_share"))


def load_overlap_pairs(batches: DataFrame) -> DataFrame:
    """Pairs of successful loads delivering the same instrument minutes, and how many disagree.

    Keys are grouped by their delivery signature: the loads delivering the key, each with
    the place of the first load that has the same values. Prices aren't part of it, so the minutes
    that the same loads deliver share few signatures, and pairs are formed once per
    signature and weighted by its key count.
    """
    item = F.struct("requested_at", "load_id", F.struct(*VALUES).alias("v"))
    per_key = batches.groupBy(*KEY).agg(F.array_sort(F.collect_list(item)).alias("_all")).where(F.size("_all") > 1)
    values = F.transform("_all", lambda d: d["v"])
    signature = F.transform("_all", lambda d: F.struct(d["load_id"].alias("load_id"), F.array_position(values, d["v"]).alias("v")))
    sigs = per_key.groupBy("instrument_id", signature.alias("_sig")).agg(F.count(F.lit(1)).alias("_keys"))
    n = F.size("_sig")
    a = sigs.select("*", F.explode(F.sequence(F.lit(0), n - 2)).alias("_i"))
    pairs = a.select("*", F.explode(F.sequence(F.col("_i") + 1, n - 1)).alias("_j"))
    first, second = F.col("_sig")[F.col("_i")], F.col("_sig")[F.col("_j")]
    flat = pairs.select("instrument_id", first["load_id"].alias("first_load_id"),
                        second["load_id"].alias("second_load_id"), "_keys",
                        (first["v"] != second["v"]).alias("_differ"))
    return flat.groupBy("first_load_id", "second_load_id", "instrument_id").agg(
        F.sum("_keys").cast("bigint").alias("n_shared"),
        F.sum(F.when(F.col("_differ"), F.col("_keys")).otherwise(0)).cast("bigint").alias("n_differing"))
