"""Ranks and positions without funnelling rows through one task.

``global_position`` numbers the rows of a table 1..n in key order. A window
without ``partitionBy`` would move every row into a single task; here the rows
are range-partitioned instead (equal keys are spread by a hash of the whole
row, so a key held by a third of the rows still spans many tasks), numbered
inside each partition, and shifted by the row counts of the partitions before
it. Only one row per partition ever reaches the planner of the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.operators.joins import materialize

_PID, _LOCAL, _SPREAD, _OFFSET = "__pid", "__local", "__spread", "__offset"


def global_position(df: DataFrame, order: Sequence[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based place of each row in ascending ``order`` (NULL first)."""
    spark = df.sparkSession
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [*[F.col(c).asc_nulls_first() for c in order], F.col(_SPREAD)]
    with_spread = df.withColumn(_SPREAD, spread)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged ranges stay in key order, so the numbering still holds.
    ranged = ((with_spread.repartitionByRange(partitions, *keys) if partitions
               else with_spread.repartitionByRange(*keys))
                .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order],
                                      F.col(_SPREAD))
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33)))
    # Fix the partition assignment so that the offsets and the rows agree.
    ranged = materialize(ranged)
    # One count per partition (at most ``n`` numbers) gives each partition's offset.
    counts = dict(ranged.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    running, rows = 0, []
    for pid in range(max(counts, default=-1) + 1):
        rows.append((pid, running))
        running += counts.get(pid, 0)
    offsets = spark.createDataFrame(rows, f"{_PID} int, {_OFFSET} long")
    return (ranged.join(F.broadcast(offsets), _PID)
                  .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
                  .drop(_PID, _LOCAL, _SPREAD, _OFFSET))
