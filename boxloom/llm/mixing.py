"""Mixing sources to target weights, with a budget that flows down a tree.

The tree has one level per column: domain, then language, then source.  A
node's budget is shared among its children by weight.  A child never gets more
than its subtree can give over ``max_epochs`` passes; what it can't use goes to
its siblings, and only what all of them can't use is left to the level above.
A leaf gives whole epochs and, from one more epoch in seeded order, the prefix
that fits.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxloom.llm.common import SPACE, written



def count_words(text: Column) -> Column:
    """Number of words, as a native measure of tokens; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none above its ``room``.

    Children are taken in the order in which they fill up as the common level
    rises.  The level stands where the first child that doesn't fill up sees it.
    """
    nodes = nodes.withColumn("weight", weight.cast("double"))
    filling = Window.partitionBy(*parent, "budget").orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c not in ("room", "weight", "budget")])
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(after)
    nodes = nodes.withColumn("level", level)
    common = F.max(F.when(F.col("weight") * F.col("level") < F.col("room"), F.col("level"))).over(Window.partitionBy(*parent, "budget"))
    given = F.least(F.col("room").cast("double"), F.coalesce(F.col("weight") * common, F.col("room").cast("double")))
    return nodes.withColumn("given", F.greatest(given, F.lit(0.0))).drop("weight", "level", "budget")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], tokens: float) -> DataFrame:
    """``given`` tokens for each leaf row with its ``room``; names without a weight weigh 1."""
    above = None
    for depth, column in enumerate(levels):
        parent, path = levels[:depth], levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"))
        nodes = nodes.withColumn("budget", F.lit(float(tokens))) if above is None else nodes.join(above.withColumnRenamed("given", "budget"), parent)
        named = [x for name, w in weights.get(column, {}).items() for x in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*named)[F.col(column)], F.lit(1.0)) if named else F.lit(1.0)
        above = _share(nodes, parent, weight).select(*path, "given")
    return above


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], *, tokens: Column, share: float, max_epochs: int = 4, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """``docs`` mixed to ``weights``: columns ``keep`` (default: all) with ``epoch`` from 0.

    The mix holds about ``share`` times the corpus's tokens, or less if
    ``max_epochs`` passes can't supply it.  ``levels`` names the tree's levels
    from the root, each with its column.  Weights must be positive.  Null names
    form a node called ``none``.  Rows without tokens come once, with epoch 0,
    wherever their leaf gets a whole epoch.  Rows equal in every column share a
    place in the order and are taken or left together.  Empty tables give empty
    mixes; columns of ``docs`` with the names used here are only replaced if
    they are called ``epoch``.
    """
    kept = [c for c in (keep or docs.columns) if c != "epoch"]
    names = list(levels)
    node = [F.coalesce(c.cast("string"), F.lit("none")).alias(f"_{n}") for n, c in levels.items()]
    path = [f"_{n}" for n in names]
    marked = docs.select(*kept, *node, tokens.cast("long").alias("_tokens"), F.xxhash64(F.lit(seed), *docs.columns).alias("_row"))
    slim = written(marked.select(*path, "_tokens", "_row"), "mix")

    leaves = written(slim.groupBy(*path).agg(F.sum("_tokens").alias("has")).withColumn("room", F.col("has") * max_epochs), "mix")
    total = leaves.agg(F.sum("has")).first()[0] or 0
    given = leaf_budgets(leaves, path, {f"_{n}": w for n, w in weights.items()}, total * share)
    epochs = F.when(F.col("has") > 0, F.floor(F.col("given") / F.col("has") + 1e-9)).otherwise(1).cast("int")
    plan = leaves.join(given, path).withColumn("epochs", epochs).withColumn("rest", F.greatest(F.col("given") - F.col("epochs") * F.col("has"), F.lit(0.0)))
    plan = written(plan.select(*path, "has", "given", "epochs", "rest"), "mix")

    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_row"))
    ordered = slim.join(plan, path).withColumn("order", order).withColumn("bin", F.shiftright("order", 52).cast("int"))
    upto = Window.partitionBy(*path).orderBy("bin")
    bins = ordered.groupBy(*path, "bin", "rest").agg(F.sum("_tokens").alias("n")).withColumn("reached", F.sum("n").over(upto))
    edge = bins.where((F.col("reached") > F.col("rest")) & (F.col("reached") - F.col("n") <= F.col("rest")))
    inside = ordered.drop("rest").join(edge.select(*path, "bin", (F.col("rest") - F.col("reached") + F.col("n")).alias("rest")), [*path, "bin"])
    running = F.sum("_tokens").over(Window.partitionBy(*path).orderBy("order"))  # equal places count together
    cut = inside.withColumn("running", running).where(F.col("running") > F.col("rest")).groupBy(*path).agg(F.min("order").alias("cut"))
    plan = written(plan.join(cut, path, "left"), "mix")

    takes = F.col("epochs") + F.when(F.col("rest") > 0, (F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_row")) < F.coalesce("cut", F.lit(2**63 - 1))).cast("int")).otherwise(0)
    times = F.when(F.col("_tokens") > 0, takes).otherwise(F.least(F.col("epochs"), F.lit(1)))
    chosen = marked.join(plan, path).withColumn("_times", times).where("_times > 0")
    return chosen.select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
