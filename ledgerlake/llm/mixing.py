"""Mixing sources to target weights, with built-in functions only.

Documents hang on a tree, such as domain, language and source. Weights divide a token budget
among the branches of each node. A branch that cannot use its share, even when its documents are
repeated for the allowed epochs, leaves the shortage to its siblings, and only when these are full
too does it reach their parent's siblings. Each leaf then gives its documents in seeded order,
epoch after epoch, until its budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.storage import stored
from ledgerlake.operators.common import broadcast_if_small

#: A leaf's seeded order has 2^12 slices. Only documents of one slice per leaf are ranked one by one.
SLICE_BITS = 12
#: Tokens of a text, by default the words that white space separates.
WORDS = r"regexp_count(text, '\\S+')"


def divide(nodes: DataFrame) -> DataFrame:
    """Divide the ``budget`` above each group of siblings among its nodes.

    ``nodes`` has ``above`` (the parent), its ``budget``, and ``node``, ``weight`` and ``capacity``
    of each child; ``budget`` becomes the child's own. A child gets its share by weight, at most its
    capacity; what full ones leave goes to the others by weight. In order of capacity per weight,
    a child is full if, those before it being full, its share of the rest covers its capacity;
    the first that is not full fixes the share per weight of itself and all after it.
    """
    order = Window.partitionBy("above").orderBy("fill", "node")
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
    ranked = ranked.withColumns({"left": F.greatest(left, F.lit(0.0)), "weight_left": weight_left})
    ranked = ranked.withColumn("level", F.when(F.col("weight_left") > 0, F.col("left") / F.col("weight_left")).otherwise(0.0))
    partly = F.when(F.col("fill") > F.col("level"), F.struct("fill", "node", "level"))
    ranked = ranked.withColumn("common", F.min(partly).over(Window.partitionBy("above"))["level"])
    share = F.when(F.col("fill") <= F.col("level"), F.col("capacity")).otherwise(F.col("weight") * F.col("common"))
    return ranked.select("node", share.alias("budget"))


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, float], budget: float | None, epochs: int) -> DataFrame:
    """``supply`` (``levels`` and ``tokens``, one row per leaf) with the ``budget`` of every leaf."""
    paths = {f"path{i}": F.array(*levels[: i + 1]) for i in range(len(levels))}
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None

    def weight(path: str) -> Column:
        return F.lit(1.0) if given is None else F.coalesce(F.element_at(given, F.array_join(path, "/")).cast("double"), F.lit(1.0))

    tree = supply.withColumns(paths)
    wanted = F.least(F.lit(1.0), *[weight(path) for path in paths]) > 0
    tree = tree.withColumn("capacity", F.when(wanted, F.col("tokens") * float(epochs)).otherwise(0.0))
    total = F.sum("tokens").cast("double") if budget is None else F.lit(float(budget))
    above = F.array().cast("array<string>")
    shares = tree.agg(total.alias("budget")).select(above.alias("above"), "budget")
    for path in paths:
        nodes = tree.groupBy(above.alias("above"), F.col(path).alias("node")).agg(F.sum("capacity").alias("capacity"))
        shares = divide(nodes.withColumn("weight", weight("node")).join(shares, "above")).withColumnRenamed("node", "above")
        above = F.col(path)
    return tree.join(shares.withColumnRenamed("above", path), path).select(*levels, "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, float],
    budget: float | None = None,
    epochs: int = 2,
    seed: int = 0,
    size: str = WORDS,
    epoch: str = "epoch",
) -> DataFrame:
    """The mixed documents: all columns of ``docs`` and the ``epoch`` (from 0), a row per epoch of a document.

    ``levels`` names the levels of the tree from the top, each with an SQL expression over ``docs``;
    ``weights`` maps paths from the top (values joined by ``/``) to weights, 1 where none is given;
    ``size`` is the SQL expression of a document's tokens; without a ``budget`` it is all tokens
    there are. A leaf whose budget is n times its tokens gives all its documents n times, and in
    the epoch that remains those that begin before the budget ends, so that it exceeds its budget
    by less than one document.

    Null level values form a branch ``(none)``. A null text has no tokens. Only rows of a leaf that share both
    ``doc_id`` and text have one place in its order and come or stay away together. An empty
    table gives an empty result. Column names of ``docs`` do not matter beyond those that the
    expressions use and ``doc_id``.

    Budgets and the last place taken are found on sizes and hashes, and one row per leaf meets the
    documents in the end, broadcast unless there are too many leaves, so texts stay where they are.
    A leaf's order is cut into slices by its leading bits, so no leaf is ever ranked in one task.
    """
    names = list(levels)
    leaf = F.struct(*[F.coalesce(F.expr(e).cast("string"), F.lit("(none)")).alias(n) for n, e in levels.items()])
    tokens = F.coalesce(F.expr(size), F.lit(0)).cast("bigint")
    # apart from the id, so that rows without one, or with a repeated one, have places of their own
    key = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select(leaf.alias("leaf"), key.alias("key"), tokens.alias("tokens")), "sizes").select("leaf.*", "key", "tokens")

    def place(of_epoch: Column, key: str | Column = "key") -> Column:
        return F.xxhash64(F.lit(seed), of_epoch, key)

    supply = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(supply, names, weights, budget, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    plan = budgets.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    plan = stored(plan, "leaf_plan")  # one row per leaf

    # where in its seeded order the partial epoch of a leaf ends
    partly = sizes.join(plan, names).where("rest > 0").withColumn("place", place(F.col("whole")))
    partly = partly.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    sums = partly.groupBy(*names, "slice").agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("rest"))
    so_far = F.sum("in_slice").over(Window.partitionBy(*names).orderBy("slice")) - F.col("in_slice")
    last = sums.withColumn("before", so_far).where("before < rest").groupBy(*names).agg(F.max_by(F.struct("slice", "before"), "slice").alias("last"))
    ranked = partly.join(last.select(*names, "last.*"), [*names, "slice"])
    earlier = Window.partitionBy(*names).orderBy("place", "key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("begins", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    ends = ranked.where("begins < rest").groupBy(*names).agg(F.max("place").alias("last_place"))
    taken = plan.join(ends, names, "left").select(F.struct(*names).alias("mix_leaf"), F.struct("whole", "last_place").alias("mix_plan"))

    own = docs.withColumn("mix_leaf", leaf).join(broadcast_if_small(stored(taken, "leaf_ends")), "mix_leaf")
    within = F.coalesce(place(F.col("mix_plan.whole"), key) <= F.col("mix_plan.last_place"), F.lit(False))
    copies = F.array_repeat(F.lit(0), F.col("mix_plan.whole") + within.cast("int"))  # empty: not taken
    return own.select(*[F.col(f"`{c}`") for c in docs.columns], F.posexplode(copies).alias(epoch, "mix_copy")).drop("mix_copy")
