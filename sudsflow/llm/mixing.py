"""Select documents so that domains, languages and sources get their target shares of tokens.

The budget flows down a tree. Each node passes its tokens on to its children by
weight, but to no child more than the documents below it can give in the allowed
number of epochs. What a child can't take goes to its siblings by their weights; only
what a whole family can't take reaches the siblings of their parent.

A leaf with a budget of 2.4 times its tokens repeats all its documents twice and adds
0.4 of them: the first ones of an order that the seed and the epoch decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The first 12 bits of a document's place name its slice of the leaf's order.
SLICE_SHIFT = 52
#: Leaves up to this number are sent to all tasks instead of dealing out the documents.
BROADCAST_LEAVES = 20_000


def _joined(rows: DataFrame, nodes: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Rows with the columns of their node; NULL keys match NULL keys."""
    nodes = nodes.withColumnsRenamed({k: f"_node{k}" for k in keys})
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_node{k}")) for k in keys], F.lit(True))
    return rows.join(nodes, match, how).drop(*(f"_node{k}" for k in keys))


def share_budget(children: DataFrame, family: list[str]) -> DataFrame:
    """Divide each family's ``budget`` among its rows by ``weight``, to ``capacity`` at most.

    Rows are taken in order of capacity per weight. What is left after the capacities
    of earlier rows, divided by the weights of the others, rises up to the water level
    and falls after it; each row gets that level times its weight or its capacity.
    """
    by_family = Window.partitionBy(*family) if family else Window.partitionBy(F.lit(0))
    order = by_family.orderBy("_ratio", F.hash(*children.columns))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    ranked = children.withColumn("_ratio", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    ranked = ranked.withColumn("_level", F.when(F.col("weight") > 0, left / F.sum("weight").over(later)))
    level = F.coalesce(F.max("_level").over(by_family), F.lit(0.0))
    return ranked.withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", level * F.col("weight")))).drop("_ratio", "_level")


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float, weights: dict[str, dict[str, float]], max_epochs: float) -> DataFrame:
    """Token budget of each leaf; ``leaves`` has the levels and their ``tokens``.

    ``weights`` names a level's values and their weights relative to their siblings.
    Values it doesn't name, NULL included, weigh 1.
    """
    budgets = None
    for depth, level in enumerate(levels):
        family = levels[:depth]
        nodes = leaves.groupBy(*levels[: depth + 1]).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        weight = F.lit(1.0)
        for value, relative in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(relative)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        else:
            nodes = _joined(nodes, budgets, family)
        budgets = share_budget(nodes, family).select(*levels[: depth + 1], "budget")
    return _joined(leaves, budgets, levels)


def token_count(text: str) -> Column:
    """Number of stretches without white space in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mix(documents: DataFrame, levels: dict[str, Column], tokens: Column, key: str = "doc_id", weights: dict[str, dict[str, float]] | None = None, share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The selected documents with all their columns and ``epochs``, how often each is used.

    ``levels`` gives each level of the tree, outermost first, as a column expression.
    The budget is ``share`` times all tokens. NULL values make nodes of their own.
    Documents without tokens are not selected. A column ``epochs`` is replaced. Each leaf
    gets its budget to within one document; rows with the same key stand together in a
    leaf's order.
    """
    names = [f"_level{i}_{name}" for i, name in enumerate(levels)]
    relative = {f"_level{i}_{name}": (weights or {}).get(name, {}) for i, name in enumerate(levels)}
    taken = documents.select("*", *(column.cast("string").alias(n) for n, column in zip(names, levels.values())), tokens.cast("long").alias("_tokens")).where("_tokens > 0")

    counted = taken.select(*names, F.col(key).alias("_key"), F.col("_tokens").alias("tokens"))
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    planned = leaf_budgets(leaves, names, total, relative, max_epochs)
    epoch = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    planned = planned.select(*names, epoch.cast("int").alias("_full"), (F.col("budget") - epoch * F.col("tokens")).alias("_rest")).checkpoint()
    few = planned.count() <= BROADCAST_LEAVES

    def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return _joined(rows, F.broadcast(plan) if few else plan, names)

    def place(column: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_full"), F.col(column))

    # The slice in which each leaf's prefix ends, then the document within it.
    ranked = with_plan(counted, planned).select(*names, "_rest", "tokens", place("_key").alias("_place"))
    ranked = ranked.withColumn("_slice", F.shiftright("_place", SLICE_SHIFT))
    slices = ranked.groupBy(*names, "_rest", "_slice").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("_until", F.sum("tokens").over(running)).where("_until > _rest and _until - tokens <= _rest")
    ends = slices.select(*names, F.col("_slice").alias("_end"), (F.col("_rest") - F.col("_until") + F.col("tokens")).alias("_within")).checkpoint()
    last = with_plan(ranked, ends).where("_slice = _end")
    placed = last.groupBy(*names, "_end", "_within", "_place").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*names).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    beyond = placed.withColumn("_until", F.sum("tokens").over(running)).where("_until > _within")
    cuts = beyond.groupBy(*names).agg(F.min("_place").alias("_cut"))

    # A leaf without a cut uses up its last epoch exactly.
    plan = _joined(planned, cuts, names, "left").checkpoint()
    chosen = with_plan(taken, plan)
    extra = F.when(F.col("_rest") > 0, F.coalesce(place(key) < F.col("_cut"), F.lit(False)).cast("int")).otherwise(0)
    return chosen.withColumn("epochs", F.col("_full") + extra).where("epochs > 0").select(*(c for c in documents.columns if c != "epochs"), "epochs")
