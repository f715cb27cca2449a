"""Mix sources to target weights by hierarchical budgeting.

Documents hang in a tree, one level per grouping (such as domain, language, source). A token budget is
handed down in proportion to the weights. A group that can't use its share passes the rest to its siblings, and
only what all siblings together can't use goes to the level above. Each leaf then takes whole epochs of its
documents and, of one more epoch, the first documents of a seeded order that fit its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import saved

# Documents of a leaf are ordered by a 64-bit hash; its upper 16 bits sum up tokens before single documents count.
BUCKET_BITS = 16


def share_out(groups: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Add ``budget`` to the groups of each parent: in proportion to ``weight``, but none above its ``capacity``.

    Groups are taken in order of capacity per weight. Those whose capacity ends below the common level are filled up, and
    the level rises for the others.
    """
    order = Window.partitionBy(*parent).orderBy("full_at", name)
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0)), F.sum("weight").over(onward))
    groups = groups.withColumn("full_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(0.0))).withColumn("level", level)
    common = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(Window.partitionBy(*parent))
    return groups.withColumn("budget", F.coalesce(F.least(F.col("capacity"), common * F.col("weight")), F.col("capacity"))).drop("full_at", "level", "parent_budget")


def weight_of(level: str, weights: dict[str, float]) -> Column:
    """Weights by group name; groups that aren't named weigh 1."""
    result = F.lit(1.0)
    for name, weight in weights.items():
        result = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(result)
    return result


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (levels and ``tokens``) with the ``budget`` of each."""
    usable = leaves.withColumn("all", F.lit(0)).withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    for level in levels:
        usable = usable.withColumn("capacity", F.when(weight_of(level, weights.get(level, {})) > 0, F.col("capacity")).otherwise(F.lit(0.0)))
    usable = saved(usable)
    parents = usable.select("all").distinct().withColumn("parent_budget", F.lit(float(budget)))
    path = ["all"]
    for level in levels:
        groups = usable.groupBy(*path, level).agg(F.sum("capacity").alias("capacity"))
        groups = groups.join(parents, path).withColumn("weight", weight_of(level, weights.get(level, {})))
        parents = share_out(groups, path, level).select(*path, level, F.col("budget").alias("parent_budget"))
        path.append(level)
    return usable.join(parents.withColumnRenamed("parent_budget", "budget"), path).select(*levels, "tokens", "budget")


def order_in(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def bucket_of(place: Column) -> Column:
    """Upper bits of a hash, in the order of signed numbers."""
    return F.shiftright(place, 64 - BUCKET_BITS)


def mix_plan(sized: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, max_epochs: int, seed: int) -> DataFrame:
    """For each leaf its whole ``epochs`` and the ``last_place, last_id`` up to which it takes the next one.

    ``sized`` has ``doc_id``, the levels and ``tokens``. The document in which a leaf's budget ends is taken if half of it fits.
    """
    leaves = sized.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaf_budgets(leaves, levels, weights, share * total, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).cast("long")
    budgets = saved(budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")))
    placed = sized.join(budgets.select(*levels, "epochs", "rest"), levels).withColumn("place", order_in(F.col("epochs"), seed))
    placed = placed.withColumn("bucket", bucket_of(F.col("place")))
    # Tokens by bucket tell where the budget of a leaf ends; only that bucket's documents are put in order.
    by_bucket = placed.groupBy(*levels, "bucket", "rest").agg(F.sum("tokens").alias("in_bucket"))
    so_far = F.sum("in_bucket").over(Window.partitionBy(*levels).orderBy("bucket"))
    last = by_bucket.withColumn("before", so_far - F.col("in_bucket")).where("before + in_bucket > rest and before <= rest").select(*levels, "bucket", "before")
    in_order = Window.partitionBy(*levels).orderBy("place", "doc_id")
    taken = placed.join(last, [*levels, "bucket"]).withColumn("sum", F.col("before") + F.sum("tokens").over(in_order)).where("sum - tokens / 2 <= rest")
    cuts = taken.groupBy(*levels).agg(F.max(F.struct("place", "doc_id")).alias("last"))
    return saved(
        budgets.join(last.select(*levels, "bucket"), levels, "left")
        .join(cuts, levels, "left")
        .select(*levels, "epochs", "bucket", F.col("last.place").alias("last_place"), F.col("last.doc_id").alias("last_id"))
    )


def copies(seed: int) -> Column:
    """How often the mix takes a document, from its ``doc_id`` and its leaf's plan."""
    place = order_in(F.col("epochs"), seed)
    earlier = bucket_of(place) < F.col("bucket")
    within = (place < F.col("last_place")) | ((place == F.col("last_place")) & (F.col("doc_id") <= F.col("last_id")))
    return F.col("epochs") + F.when(earlier | F.coalesce(within, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def mix_sources(
    docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """``doc_id``, the levels, ``tokens`` (words) and ``copies`` for every document.

    ``levels`` names the tree's groupings from the top and ``weights`` the target weight of their groups (1 if not
    named). The mix has ``share`` times the tokens of ``docs`` unless ``max_epochs`` copies of everything with a weight are
    fewer. A null group is the group ``""``; a null text has no tokens.
    """
    names = list(levels)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    sized = saved(docs.select("doc_id", *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()], tokens.alias("tokens")))
    plan = mix_plan(sized, names, weights, share, max_epochs, seed)
    return sized.join(plan, names).select("doc_id", *names, "tokens", copies(seed).alias("copies"))


def take_mix(
    docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """The documents of a mix with their own columns, each in as many rows as the mix has copies of it."""
    taken = mix_sources(docs, levels, weights, share, max_epochs, seed).where("copies > 0")
    taken = taken.select("doc_id", F.array_repeat(F.lit(True), F.col("copies").cast("int")).alias("each copy"))
    return docs.join(taken, "doc_id").withColumn("each copy", F.explode("each copy")).select(docs.columns)
