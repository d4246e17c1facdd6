"""Join helpers with an explicit size check before broadcasting.

A dimension is broadcast only after its row count has been measured and found
under a limit; above the limit the join stays a shuffle join, and adaptive
execution splits the partitions of very active keys (skew join). Callers hand
in data that is already materialized (a written table or a checkpoint), so the
count is a cheap metadata or file scan, not a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propledger.session import scratch_dir

#: Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000

#: And in bytes.
DEFAULT_BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df``, a stored table, is small enough in rows and in bytes."""
    width = F.lit(0)
    for field in df.schema.fields:  # text and binary by length, the rest as one word
        kind = field.dataType.typeName()
        column = F.col(f"`{field.name}`")
        width = width + 8 + (F.coalesce(F.octet_length(column), F.lit(0))
                             if kind in ("string", "binary") else 8)
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    Lineage is cut there: a lost executor recomputes nothing upstream, later
    readers scan the stored columns instead of replaying the plan, and the
    optimizer sees the real size of the stored table. (An eager
    ``checkpoint()`` would compute the input twice unless it were cached.)
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and is small in bytes."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, left_key: str,
                             right_key: str) -> DataFrame:
    """Left join in which rows with a NULL key bypass the shuffle.

    A NULL key never matches, but a shuffle join would still send every such
    row to the one partition that NULL hashes to. They are split off, given
    NULL right-hand columns and unioned back.
    """
    missing = left.where(F.col(left_key).isNull()).select(
        left["*"], *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    present = left.where(F.col(left_key).isNotNull())
    joined = present.join(right, present[left_key] == right[right_key], "left")
    return joined.unionByName(missing)


def left_join_with_default(left: DataFrame, right: DataFrame, left_key: str,
                           right_key: str, default, keep: Sequence[Column]) -> DataFrame:
    """Left join on ``coalesce(left_key, default) = right_key``.

    A NULL key on the left is replaced by ``default`` before matching, so if
    the right side ever holds ``default`` every key-less row matches it. This is
    deliberately not a null-safe join.
    """
    cond = F.coalesce(left[left_key], F.lit(default)) == right[right_key]
    return left.join(right, cond, "left").select(left["*"], *keep)


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     salts: int = 64, hot_share: float = 0.001) -> DataFrame:
    """Left join that splits very frequent keys of ``big`` over ``salts`` tasks.

    Hot keys are those holding more than ``hot_share`` of ``big``'s rows; there
    are at most ``1 / hot_share`` of them, so their list is small by
    construction. Rows of ``big`` with a hot key get a salt from a hash of the
    whole row; the few ``small`` rows of hot keys are repeated once per salt;
    every other key joins with salt 0. Each hot key is then spread over
    ``salts`` shuffle partitions instead of one, and no row is dropped or
    duplicated: each ``big`` row meets exactly the ``small`` rows of its key.
    Rows with a NULL key are set aside before the shuffle and added back.
    """
    missing = big.where(F.col(big_key).isNull()).select(
        big["*"], *[F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields])
    big = big.where(F.col(big_key).isNotNull())
    counts = big.groupBy(F.col(big_key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    # At most 1 / hot_share keys can pass the threshold: a proven bound.
    hot = F.broadcast(materialize(
        counts.where(F.col("__n") > F.lit(hot_share * total))
              .select("__k", F.lit(True).alias("__hot")), "hot-keys"))
    flagged_big = big.join(hot, big[big_key] == hot["__k"], "left").drop("__k")
    salted_big = flagged_big.withColumn(
        "__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                                F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("__hot")
    flagged_small = small.join(hot, small[small_key] == hot["__k"], "left").drop("__k")
    salted_small = (flagged_small
                    .withColumn("__salt", F.explode(
                        F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                         .otherwise(F.array(F.lit(0)))))
                    .withColumn("__salt", F.col("__salt").cast("int"))
                    .drop("__hot"))
    cond = ((salted_big[big_key] == salted_small[small_key])
            & (salted_big["__salt"] == salted_small["__salt"]))
    joined = (salted_big.join(salted_small, cond, "left")
                        .drop(salted_big["__salt"]).drop(salted_small["__salt"]))
    # Rows with a NULL key never match; they skip the shuffle altogether.
    return joined.unionByName(missing)


def left_join_dimension(big: DataFrame, dim: DataFrame, big_key: str, dim_key: str,
                        max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` when its measured size allows, else a salted shuffle join."""
    if fits_broadcast(dim, max_rows):
        b = F.broadcast(dim)
        return big.join(b, big[big_key] == b[dim_key], "left")
    return salted_left_join(big, dim, big_key, dim_key)
