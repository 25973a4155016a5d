"""Load symbols that differ from a registered symbol only by case or surrounding white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import text


def normalised_symbol(c: F.Column) -> F.Column:
    return F.upper(text.strip_ws(c))


def symbol_near_duplicates(bar_loads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Unregistered load symbols whose trimmed, upper-cased form matches a registered symbol.

    Only reports; nothing is merged. Both sides are reduced to distinct symbols
    before the join on the normalised form.
    """
    loads = bar_loads.groupBy(F.col("symbol").alias("load_symbol")).agg(F.count(F.lit(1)).alias("n_loads"))
    loads = loads.join(instruments.select(F.col("symbol").alias("load_symbol")), "load_symbol", "left_anti")
    reg = instruments.select(F.col("symbol").alias("registered_symbol"), "instrument_id",
                             normalised_symbol(F.col("symbol")).alias("_norm"))
    return (loads.withColumn("_norm", normalised_symbol(F.col("load_symbol")))
            .join(reg, "_norm")
            .select("load_symbol", "registered_symbol", "instrument_id", "n_loads"))
