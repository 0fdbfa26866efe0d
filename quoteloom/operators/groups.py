"""Skew-resistant salted joins between rows and their groups.

Each row is assigned a salt. Each group's aggregate records the salts that occur in the group and
is replicated only to those. A single-row group therefore costs one row, while a hot key is spread
across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from quoteloom.settings import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS

_SALT = "group_salt"
_MAX_SALTS = 4_096


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    aggs: dict[str, Column],
    refine: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
) -> DataFrame:
    """Add per-``key`` aggregates to every row, like a window partitioned by ``key``.

    ``refine`` may join or filter the aggregated groups before they are joined back. Rows with a
    null key, or whose group was filtered out, get nulls.
    """
    num_salts = min(4 * SHUFFLE_PARTITIONS.get(df.sparkSession), _MAX_SALTS)
    salted_df = df.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    )
    agg_cols = (agg.alias(name) for name, agg in aggs.items())
    groups_df = refine(
        salted_df.groupBy(key).agg(*agg_cols, collect_set(_SALT).alias(_SALT))
    )
    replicated_df = groups_df.withColumn(_SALT, explode(_SALT))
    return salted_df.join(replicated_df, [key, _SALT], "left").drop(_SALT)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join a lookup table of any size using salting. It must be unique on ``key``."""
    return with_group_aggregates(
        df, key, spread_by, {}, lambda groups_df: groups_df.join(lookup_df, key)
    )


def left_join_stored_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Like ``left_join_lookup`` for a narrow materialized table, but broadcast it if small."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS.get(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), key, "left")
    return left_join_lookup(df, lookup_df, key, spread_by)


def broadcast_if_small(df: DataFrame, num_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow materialized table if it is within the broadcast limit.

    Size is measured by ``num_entries``, which defaults to the row count.
    """
    num_entries = df.count() if num_entries is None else num_entries
    return (
        broadcast(df) if num_entries <= MAX_BROADCAST_ROWS.get(df.sparkSession) else df
    )
