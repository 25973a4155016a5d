"""What loads change in statistics that were computed before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.operators import merge
from sessionbars.operators import window_metrics as wm
from sessionbars.operators.bars import DAY_KEY

SESSION_KEY = [*DAY_KEY, "session"]
COMPARED = ("open", "high", "low", "close", "volume", "trades_count", "bar_count", "is_complete")


def session_summary_revisions(store: DataFrame, seq: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Daily session statistics that the loads in `seq` (see `merge.sequenced`) add, drop or revise.

    Only instrument-days on which a bar is written or replaced can change, so both sides are
    computed for those days alone.
    """
    written = seq.where("_writes")
    replaced = store.join(written.select(*merge.KEY), merge.KEY, "left_semi")
    days = written.select(*DAY_KEY).unionByName(replaced.select(*DAY_KEY)).distinct()
    sides = []
    for side, bars in (("old", store), ("new", merge.merged_store(store, seq))):
        daily = wm.session_summary_daily(bars.join(days, DAY_KEY, "left_semi"), tolerance)
        sides.append(daily.select(*SESSION_KEY, F.lit(True).alias(f"_{side}"), *[F.col(c).alias(f"{side}_{c}") for c in COMPARED]))
    both = sides[0].join(sides[1], SESSION_KEY, "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").otherwise("revised")
    pairs = [(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in COMPARED]
    same = F.lit(True)
    for old, new in pairs:
        same = same & old.eqNullSafe(new)
    return both.where((change != "revised") | ~same).select(*SESSION_KEY, change.alias("change"), *[c for pair in pairs for c in pair])
