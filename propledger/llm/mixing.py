"""Mix the sources of a corpus to target weights, by Pareto order sampling.

Every source gets a target number of words. A document's expected number of copies
follows from its source's target and its length; the whole part of that number is
certain, and the rest is its inclusion probability ``p``. Documents are ranked by
random odds over inclusion odds, ``u/(1-u) / (p/(1-p))``, and each source takes them
in that order until the words it still lacks are reached. ``u`` is a hash of the
document's id and a seed, so a rerun takes the same documents.

The order is never sorted as a whole. Word counts per source and slice of the rank
find the slice in which the words run out, and only that slice is summed up row by
row; a source with a third of all documents is no single task's work. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propledger.operators.joins import broadcast_if_small, materialize

#: No document is taken more often than this.
MOST_COPIES = 3

#: Source weights by order of name; they repeat for further sources.
WEIGHTS = (1, 2, 3)

#: Long documents are taken less readily: expected copies fall with length to this
#: power, so that a source's words come from many documents rather than a few.
LENGTH_POWER = 0.25

#: Slices of the rank per source.
SLICES = 1 << 16

_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_SPACE)), F.lit(0)).cast("long")


def share_out(items: DataFrame, total: str, weight: str, size: str, most: float,
              tie: str, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: ``total`` shared by ``weight``, no item above ``most`` times its size.

    What an item cannot take is shared again by weight until none is above. The items
    that end at the limit are the first ones by weight per size. Cutting off more of
    them raises what the others get per weight up to the right cut and lowers it
    after, so the largest such level is the answer.
    """
    usable = F.when(F.col(size) > 0, F.col(weight).cast("double")).otherwise(F.lit(0.0))
    order = Window.partitionBy(*by).orderBy(
        F.when(F.col(size) > 0, F.col(weight) / F.col(size)).desc_nulls_last(), F.col(tie))
    above = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    weights = F.sum(usable).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(weights > 0, (F.col(total) - F.lit(most) * above) / weights)
    return (items.withColumn("__level", level)
                 .withColumn("__level", F.max("__level").over(Window.partitionBy(*by)))
                 .withColumn(name, F.coalesce(F.least(F.lit(float(most)) * F.col(size),
                                                      F.col("__level") * usable), F.lit(0.0)))
                 .drop("__level"))


def _random_rank(expected: Column, id_col: str, seed: int) -> Column:
    """Place in the Pareto order, as a number from 0 to 1; NULL if nothing is left to chance."""
    bits = F.xxhash64(F.col(id_col), F.col("__size"), F.lit(seed))
    u = (F.shiftrightunsigned(bits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    p = expected - F.floor(expected)
    odds = u / (1 - u) * (1 - p) / p
    return F.when((p > 0) & (F.col("__size") > 0), odds / (1 + odds))


def _length_class() -> Column:
    return F.floor(F.log2(F.greatest("__size", F.lit(1)))).cast("int")


def plan_mix(sized: DataFrame, id_col: str = "doc_id", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """What each source and length class gets, from ``id, source, __size``.

    One row per source and power of two of the length: the source's size and target,
    the expected copies of a document, and the last random rank that is taken.
    """
    source, length = F.col(source_col).alias("__source"), _length_class().alias("__class")
    classes = materialize(sized.groupBy(source, length).agg(F.sum("__size").alias("__words")),
                          "mix-classes")
    by_name = Window.orderBy(F.col("__source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (classes.groupBy("__source").agg(F.sum("__words").alias("__source_size"))
                      .withColumn("__weight", F.element_at(
                          F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int")))
                      .withColumn("__total", F.sum("__source_size").over(Window.partitionBy())))
    sources = share_out(sources, "__total", "__weight", "__source_size", MOST_COPIES,
                        "__source", "__target")
    plan = (classes.join(sources.withColumnRenamed("__source", "__s"),
                         F.col("__source").eqNullSafe(F.col("__s")))
                   .withColumn("__pull", F.col("__words")
                               * F.pow(F.lit(2.0), -F.lit(LENGTH_POWER) * F.col("__class"))))
    plan = share_out(plan, "__target", "__pull", "__words", MOST_COPIES, "__class", "__share",
                     ("__source",))
    certain = F.floor(F.col("__expected")) * F.col("__words")
    plan = materialize(
        plan.withColumn("__expected", F.when(F.col("__words") > 0, F.least(
                F.lit(float(MOST_COPIES)), F.col("__share") / F.col("__words")))
                .otherwise(F.lit(0.0)))
            .withColumn("__lacking", F.col("__target")
                        - F.sum(certain).over(Window.partitionBy("__source")))
            .select("__source", "__class", "__source_size", "__target", "__expected",
                    "__lacking"), "mix-plan")

    ranked = (_with_plan(sized, plan, source_col)
              .withColumn("__rank", _random_rank(F.col("__expected"), id_col, seed))
              .where(F.col("__rank").isNotNull())
              .withColumn("__slice", F.floor(F.col("__rank") * SLICES).cast("int")))
    slices = (ranked.groupBy("__source", "__slice")
                    .agg(F.sum("__size").alias("__n"), F.first("__lacking").alias("__lacking")))
    so_far = Window.partitionBy("__source").orderBy("__slice")
    last = (slices.withColumn("__end", F.sum("__n").over(so_far))
                  .where((F.col("__end") >= F.col("__lacking"))
                         & (F.col("__end") - F.col("__n") < F.col("__lacking")))
                  .select(F.col("__source").alias("__s"), F.col("__slice").alias("__cut"),
                          (F.col("__lacking") - F.col("__end") + F.col("__n")).alias("__room")))
    last = broadcast_if_small(materialize(last, "mix-last-slices"))
    in_order = (Window.partitionBy("__source").orderBy("__rank", id_col)
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = (ranked.join(last, F.col("__source").eqNullSafe(F.col("__s"))
                         & (F.col("__slice") == F.col("__cut")))
                   .withColumn("__sum", F.sum("__size").over(in_order))
                   .where(F.col("__sum") - F.col("__size") / 2 <= F.col("__room"))
                   .groupBy("__source").agg(F.max("__rank").alias("__upto")))
    # None of the last slice may fit: then the order ends where that slice begins. A
    # source that never runs out of room takes every document that has a rank.
    ends = (last.join(taken, F.col("__s").eqNullSafe(F.col("__source")), "left")
                .select("__s", F.coalesce("__upto", (F.col("__cut") - F.lit(0.5)) / SLICES)
                        .alias("__upto")))
    return materialize(
        plan.join(ends, F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__s")
            .withColumn("__upto", F.coalesce("__upto", F.when(F.col("__lacking") > 0.5, 2.0)
                                             .otherwise(-1.0))), "mix-plan")


def _with_plan(sized: DataFrame, plan: DataFrame, source_col: str) -> DataFrame:
    plan = broadcast_if_small(plan)
    return (sized.withColumn("__c", _length_class())
                 .join(plan, F.col(source_col).eqNullSafe(F.col("__source"))
                       & (F.col("__c") == F.col("__class"))).drop("__c", "__class"))


def apply_mix(sized: DataFrame, plan: DataFrame, id_col: str = "doc_id",
              source_col: str = "source", seed: int = 17) -> DataFrame:
    """Add ``__source_size``, ``__target`` (of the row's source) and ``__copies``."""
    rank = _random_rank(F.col("__expected"), id_col, seed)
    chance = F.coalesce(rank <= F.col("__upto"), F.lit(False)).cast("long")
    return (_with_plan(sized, plan, source_col)
            .withColumn("__copies", F.floor("__expected") + chance)
            .drop("__source", "__expected", "__lacking", "__upto"))


def mixing_table(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                 text_col: str = "text", weights: tuple[float, ...] = WEIGHTS,
                 seed: int = 17) -> DataFrame:
    """``id, size, source_size, target, copies, taken`` of every row of ``docs``.

    NULL and empty text have size 0 and are never taken. NULL is a source of its own,
    last by name. Rows that repeat id and text are taken alike. An empty table gives no
    rows.
    """
    sized = materialize(docs.select(id_col, source_col, word_count(F.col(text_col)).alias("__size")),
                        "mix-sizes")
    plan = plan_mix(sized, id_col, source_col, weights, seed)
    return apply_mix(sized, plan, id_col, source_col, seed).select(
        id_col, F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), F.col("__copies").alias("copies"),
        (F.col("__copies") * F.col("__size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: tuple[float, ...] = WEIGHTS,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    size = word_count(F.col(text_col)).alias("__size")
    sized = materialize(docs.select(id_col, source_col, size), "mix-sizes")
    plan = plan_mix(sized, id_col, source_col, weights, seed)
    mixed = apply_mix(docs.select("*", size), plan, id_col, source_col, seed)
    return (mixed.where(F.col("__copies") > 0)
                 .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
                 .select(*docs.columns))
