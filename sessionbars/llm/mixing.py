"""Samples documents so that sources, languages and topics reach target shares of the tokens.

The documents are first added up to cells, one for each combination of categories. Iterative proportional
fitting then runs on the cells as Spark jobs: every category of every dimension has a factor of its own, and a
step sets the factors of one dimension by one grouped sum. There may be any number of categories.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.columns import free_name
from sessionbars.sources.store import cut_lineage

#: Target shares follow the present ones to this power: below 1 makes small categories larger.
TEMPERATURE = 0.5
#: Share of all tokens that the sample should hold.
FRACTION = 0.5
#: Fitting ends when all shares together are off by this much, or no longer come closer by STEP of it in a
#: round, as happens to targets that exclude each other.
TOLERANCE, STEP, ROUNDS = 1e-6, 0.01, 200

_OTHER, _NULL = "\x00other", "\x00null"


def target_shares(cells: DataFrame, key: str, given: dict[str, float] | None) -> DataFrame:
    """Target of each category that has tokens: as given, with _OTHER taking the rest, or the present share by TEMPERATURE."""
    sums = cells.groupBy(key).agg(F.sum("mass").alias("mass")).where("mass > 0")
    if given is None:
        wanted = F.pow("mass", F.lit(TEMPERATURE))
    else:
        shares = {**given, _OTHER: max(0.0, 1 - sum(given.values()))}
        table = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], f"{key} string, given double")
        sums, wanted = sums.join(table, key, "left"), F.coalesce("given", F.lit(0.0))
    sums = cut_lineage(sums.select(key, wanted.alias("wanted")))
    total = sums.agg(F.sum("wanted")).first()[0] or 1.0
    return sums.select(key, (F.col("wanted") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with the `weight` under which each dimension's shares of the mass equal its targets.

    targets: for the column of each dimension its categories and their `target`. A weight is the product of its
    categories' factors. Combinations without mass stay empty, whatever the targets.
    """
    total = cells.agg(F.sum("mass")).first()[0] or 1.0
    factors = {key: table.withColumn("factor", F.lit(1.0)) for key, table in targets.items()}

    def weighted(keys: list[str]) -> DataFrame:
        joined = reduce(lambda df, k: df.join(factors[k].select(k, F.col("factor").alias(f"factor_{k}")), k), keys, cells)
        return joined.withColumn("weight", reduce(mul, (F.col(f"factor_{k}") for k in keys), F.lit(1.0))).drop(*(f"factor_{k}" for k in keys))

    last = float("inf")
    for _ in range(ROUNDS):
        for key in targets:
            sums = weighted([k for k in targets if k != key]).groupBy(key).agg((F.sum(F.col("mass") * F.col("weight")) / total).alias("sum"))
            fitted = factors[key].join(sums, key).select(key, "target", F.when(F.col("sum") > 0, F.col("target") / F.col("sum")).otherwise(0.0).alias("factor"),
                                                         F.abs(F.col("target") - F.col("factor") * F.col("sum")).alias("off"))
            factors[key] = cut_lineage(fitted)
        off = reduce(DataFrame.unionAll, (table.select("off") for table in factors.values())).agg(F.sum("off")).first()[0] or 0.0
        if off <= TOLERANCE or off > (1 - STEP) * last:
            break
        last = off
    return weighted(list(targets))


def inclusion(cells: DataFrame, tokens: float) -> DataFrame:
    """Cells with the sampling `probability`, in proportion to the weight but 1 at most, for a sample of `tokens`; `weight` is what is left over.

    The factor of the proportion grows until the cells that are not taken whole make up what the others leave open;
    each pass takes more cells whole or is the last.
    """
    scale = 0.0
    while True:
        part = F.col("weight") * scale
        whole, rest = cells.agg(F.sum(F.when(part >= 1, F.col("mass"))), F.sum(F.when(part < 1, F.col("mass") * F.col("weight")))).first()
        grown = (tokens - (whole or 0.0)) / rest if rest else 0.0
        if grown <= scale * (1 + 1e-12):
            break
        scale = grown
    part = F.col("weight") * scale
    return cells.withColumn("probability", F.least(F.lit(1.0), part)).withColumn("weight", F.greatest(F.lit(1.0), part))


def mix_documents(docs: DataFrame, dimensions: dict[str, Column], targets: dict[str, dict[str, float]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", fraction: float = FRACTION) -> DataFrame:
    """Sample documents by chances that bring every dimension's token shares to their targets.

    dimensions: name and expression of each. targets: per dimension the share of each category; what is not
    named shares the rest. In a dimension without targets every category gets one by
    TEMPERATURE. Null is a category like any other. Tokens are words between white space.

    Returns the chosen rows of docs with probability, the chance that a row had, and weight: 1, or more
    where even all documents of a cell fall short of its target; shares are met when tokens count by
    weight. A row is chosen by a hash of its id and text, so a rerun gives the same sample and repeated
    rows share their fate. Documents without words have no tokens and are left out. Columns of docs
    called probability or weight are replaced; all others stay, whatever their names.
    """
    targets = targets or {}
    prefix = free_name(docs, "cell")
    keys = {name: f"{prefix}{k}" for k, name in enumerate(dimensions)}

    def category(name: str) -> Column:
        value = F.coalesce(dimensions[name].cast("string"), F.lit(_NULL))
        return F.when(value.isin(list(targets[name])), value).otherwise(F.lit(_OTHER)) if name in targets else value

    categories = {key: category(name) for name, key in keys.items()}
    tokens = F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("double")
    cells = cut_lineage(docs.select(*(e.alias(k) for k, e in categories.items()), tokens.alias("mass"))
                        .groupBy(*categories).agg(F.sum("mass").alias("mass")).where("mass > 0"))
    weighted = cut_lineage(rake(cells, {key: target_shares(cells, key, targets.get(name)) for name, key in keys.items()}))
    total = cells.agg(F.sum("mass")).first()[0] or 0.0
    # Spark sends the cells to all tasks if their file is small enough, and else splits hot cells by its adaptive join.
    chances = cut_lineage(inclusion(weighted, fraction * total).drop("mass"))
    drawn = (F.shiftrightunsigned(F.xxhash64(id_col, text_col), 11).cast("double")) * 2.0**-53
    return (docs.drop("probability", "weight").withColumns(categories).where(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"))
            .join(chances, list(categories)).where(drawn < F.col("probability")).drop(*categories)
            .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("probability", "weight")], "probability", "weight"))


def text_form(text: Column) -> Column:
    """A coarse topic for tables that have none: what kind of text it is."""
    length = F.length(text)
    return (F.when(text.contains(" | "), "table").when(length < 500, "note").when(length < 5000, "article").otherwise("long read"))


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Half of the corpus, with the weights of sources, languages and text forms evened out."""
    return mix_documents(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))})


def documents_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents chosen for an evened-out corpus, with their chances and weights."""
    return mix_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "source", "lang", "probability", "weight")
