"""Mixing documents to target shares by iterative proportional fitting.

Tokens are counted by cell (source, language, topic). Raking scales the cells'
weights until the shares of every dimension match its targets at once. Documents
are then sampled with probabilities that give those weights in expectation.
Everything runs as DataFrame expressions; only the small table of cells is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.sources.scratch import shared_dir

_SPACE = " \t\n\x0b\f\r"
DIMENSIONS = ("source", "lang", "topic")


def _count_of(signs: str, text: str) -> Column:
    """How many characters of the text are among ``signs``, all of them ASCII; deleting them one by one reads fast."""
    left = F.col(text)
    for sign in signs:
        left = F.replace(left, F.lit(sign), F.lit(""))
    return F.octet_length(text) - F.octet_length(left)


def token_count(text: str = "text") -> Column:
    """Words of the text, estimated by its white space; 0 for null."""
    return F.coalesce(_count_of(_SPACE, text) + F.when(F.length(text) > 0, 1).otherwise(0), F.lit(0)).cast("long")


def form_of(text: str = "text") -> Column:
    """A coarse topic by form: table, symbols or prose, by the share of their signs in the whole text."""
    share = lambda signs: F.try_divide(_count_of(signs, text), F.length(text))
    return F.when(share("|") > 0.02, "table").when(share("#$%&*!") > 0.05, "symbols").otherwise("prose")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], tolerance: float = 1e-4, cycles: int = 60) -> DataFrame:
    """cells (one row per combination, with ``tokens``) with a column ``weight``, the share of tokens it should have.

    targets: for each dimension, shares of some of its values. Values that are
    not listed (null too) divide what is left in proportion to their tokens.
    Where no weights meet all targets, the last of ``cycles`` cycles counts. All
    weights are 0 where the listed shares leave nothing to the values there are.
    """
    spark = cells.sparkSession
    shared_dir(spark)
    whole = Window.partitionBy(F.lit(0))
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens") / F.sum("tokens").over(whole))
    for name, wanted in targets.items():
        listed = F.coalesce(F.col(name).isin(list(wanted)), F.lit(False))
        given = F.lit(None).cast("double")
        for value, share in wanted.items():
            given = F.when(F.col(name) == value, float(share)).otherwise(given)
        own = F.sum("weight").over(Window.partitionBy(name))
        others = F.sum(F.when(~listed, F.col("weight")).otherwise(0)).over(whole)
        left = max(0.0, 1 - sum(wanted.values()))
        cells = cells.withColumn(f"__{name}", F.when(listed, given).otherwise(left * own / others))
    cells = cells.checkpoint()
    for _ in range(0, cycles, 5):
        for _ in range(5):
            for name in targets:
                total = F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"__{name}") / total).otherwise(0))
            total = F.sum("weight").over(whole)
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") / total).otherwise(0.0))
        cells = cells.checkpoint()
        off = [cells.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"__{name}")).alias("off")) for name in targets]
        worst = max((d.agg(F.max("off")).first()[0] or 0.0) for d in off) if off else 0.0
        if worst <= tolerance:
            break
    return cells.drop(*(f"__{name}" for name in targets))


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], topic: Column | None = None, tokens: int | None = None,
        seed: int = 0) -> DataFrame:
    """A sample of docs whose token shares meet the targets in expectation; columns are those of docs.

    docs: doc_id, text, source, lang. ``tokens`` is the expected size; without
    it, the sample is the largest that meets the targets without repeats.
    Above that size, scarce cells are taken whole. Whether a document is taken
    depends on its doc_id and the seed. Documents without words are left out, and
    all are where the targets leave every weight at 0.
    """
    own = "_" * (1 + max(map(len, docs.columns)))  # no column of docs begins like this
    names = [f"{own}{d}" for d in DIMENSIONS]
    known = docs.withColumns(dict(zip(names, (F.col("source"), F.col("lang"), form_of() if topic is None else topic))) | {
        f"{own}tokens": token_count()})
    cells = rake(known.groupBy(*names).agg(F.sum(f"{own}tokens").alias("tokens")).toDF(*DIMENSIONS, "tokens"), targets)
    room = F.min(F.when(F.col("weight") > 0, F.col("tokens") / F.col("weight"))).over(Window.partitionBy(F.lit(0)))
    size = F.lit(float(tokens)) if tokens else room
    taken = F.when(F.col("weight") > 0, F.least(F.lit(1.0), size * F.col("weight") / F.col("tokens"))).otherwise(0.0)
    chance = cells.select(*(F.col(d).alias(f"{own}_{d}") for d in DIMENSIONS), taken.alias(f"{own}chance"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    match = [F.col(f"{own}{d}").eqNullSafe(F.col(f"{own}_{d}")) for d in DIMENSIONS]
    return known.where(F.col(f"{own}tokens") > 0).join(F.broadcast(chance), match).where(
        draw < F.col(f"{own}chance")).select(*(known[c] for c in docs.columns))
