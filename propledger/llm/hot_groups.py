"""Join rows with their groups when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this share of all rows (at most 1 / share groups) are broadcast,
#: so that no task gets all rows of one group.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join on ``key``; ``groups`` has one row per key and its number of rows, ``size``.

    ``groups`` is read three times and should be a stored table.
    """
    hot = F.col(size) > F.lit(HOT_SHARE * total)
    frequent = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(groups.where(~hot), key))
