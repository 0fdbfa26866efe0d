"""Skew-resistant equi-joins for data in which one key holds a large share of the rows."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    expr,
    isnull,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quoteloom.settings import MAX_BROADCAST_ROWS, MIN_CHUNK_ROWS, SHUFFLE_PARTITIONS

_SALT = "salt"

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 32

# Salts are hash-partitioned, so each partition needs several for the load to be balanced.
_SALTS_PER_PARTITION = 16


def merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    spread_hot_keys: bool = True,
) -> DataFrame:
    """Inner join with pandas semantics: null keys match, and overlapping columns get suffixes.

    ``spread_hot_keys`` costs an extra scan of both sides; disable it for inputs known to be small.
    """
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    join_fn = skew_join if spread_hot_keys else _equi_join
    return join_fn(left, right, keys, nulls_match=True)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    closely: bool = False,
) -> DataFrame:
    """Inner join that distributes keys with many rows or many matches across several tasks.

    The larger side of a hot key is salted and the other side is replicated for every salt. Unlike
    Spark's adaptive skew handling, this also catches keys with few input rows but a large fan-out.
    Sampling detects those from a few thousand rows per side, or a few hundred with ``closely``.
    """
    hot_keys = _detect_hot_keys(left, right, keys, closely)
    if hot_keys is None:
        return _equi_join(left, right, keys, nulls_match)
    return _salted_join(left, right, hot_keys, keys, nulls_match)


def colocated_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Skew join two tables that are bucketed identically on ``keys``; null keys do not match.

    All keys are counted, and non-skewed keys joined, within their buckets. Only the rows of hot
    keys are shuffled.
    """
    keys = list(keys)
    hot_keys = _top_hot_keys(count_rows_per_key(left, right, keys), keys)
    if hot_keys is None:
        return left.join(right.hint("merge"), keys)
    (left, right), skewed_sides = (
        [side.join(broadcast(hot_keys), keys, how) for side in (left, right)]
        for how in ("anti", "semi")
    )
    skewed_joined = _salted_join(*skewed_sides, hot_keys, keys, nulls_match=False)
    return left.join(right.hint("merge"), keys).unionByName(skewed_joined)


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``left_rows, right_rows`` per common key, without a shuffle if bucketing matches."""
    left_counts = left.groupBy(*keys).agg(count("*").alias("left_rows"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("right_rows"))
    return left_counts.join(right_counts.hint("merge"), list(keys))


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join a narrow, materialized lookup table: broadcast if small, otherwise skew join."""
    if lookup.count() <= MAX_BROADCAST_ROWS.get(df.sparkSession):
        return df.join(broadcast(lookup), list(keys))
    return skew_join(df, lookup, keys)


def reduce_hot_keys(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to hot-key rows only, ahead of a shuffle with no map-side combine."""
    hot_keys = _detect_hot_keys(df, df.limit(0), keys)
    if hot_keys is None:
        return df
    non_skewed, skewed = (
        df.join(broadcast(hot_keys), list(keys), how) for how in ("anti", "semi")
    )
    return non_skewed.unionByName(reduce_fn(skewed))


def join_previous_day(df: DataFrame, daily: DataFrame, spread_by: str) -> DataFrame:
    """As-of join each row to its instrument's latest ``daily`` row strictly before its ``day``.

    Rows with no earlier day are dropped. The lookup runs on distinct instruments and days, so its
    size is bounded by the calendar; matches are joined back with a salt hashed from ``spread_by``.
    """
    keys = ["instrument", "day"]
    num_salts = min(SHUFFLE_PARTITIONS.get(df.sparkSession), 1_024)
    salted = df.withColumn(_SALT, pmod(xxhash64(spread_by), lit(num_salts)))

    lookup_keys = salted.groupBy(*keys).agg(collect_set(_SALT).alias("salts"))
    value_struct = struct(*(name for name in daily.columns if name not in keys))
    daily_values = daily.select(*keys, value_struct.alias("found"))
    timeline = lookup_keys.unionByName(daily_values, allowMissingColumns=True)
    # A lookup row sorts before the value row of the same day, so it only sees earlier days.
    as_of_window = Window.partitionBy("instrument").orderBy("day", isnull("salts"))
    matches = (
        timeline.withColumn("found", last("found", ignorenulls=True).over(as_of_window))
        .where("found IS NOT NULL")
        .select(*keys, explode("salts").alias(_SALT), "found.*")
    )
    return salted.join(matches, [*keys, _SALT]).drop(_SALT)


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nulls_match: bool,
    how: str = "inner",
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = (equal_null(key, alias) for key, alias in key_aliases.items())
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def _detect_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], closely: bool = False
) -> DataFrame | None:
    """Run ``_top_hot_keys`` on row counts estimated from a sample.

    A hot key has at least ``sqrt(rows_per_task)`` rows on one of the two sides.
    """
    rows_per_task = MIN_CHUNK_ROWS.get(left.sparkSession)
    fraction = min(
        1.0,
        _SAMPLES_PER_HOT_KEY / (4 * rows_per_task**0.5 if closely else rows_per_task),
    )
    left_sample, right_sample = (
        side.select(*keys, lit(is_left).alias("is_left")).sample(
            fraction, seed=int(is_left)
        )
        for side, is_left in ((left, True), (right, False))
    )
    key_counts = (
        left_sample.union(right_sample)
        .groupBy(*keys)
        .agg(
            expr(f"greatest(count_if(is_left) / {fraction}D, 1) AS left_rows"),
            expr(f"greatest(count_if(NOT is_left) / {fraction}D, 1) AS right_rows"),
        )
    )
    return _top_hot_keys(key_counts, keys)


def _top_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with the largest join output, limited to the shuffle partition count."""
    spark = key_counts.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.get(spark)
    rows_per_task = MIN_CHUNK_ROWS.get(spark)
    hot_keys = (
        key_counts.withColumn(
            "tasks", expr(f"double(left_rows) * right_rows / {rows_per_task}")
        )
        .where("tasks > 1")
        .orderBy(desc("tasks"))
        .limit(num_partitions)
        .select(
            *keys,
            expr(
                f"ceil(least(tasks, {num_partitions}) * {_SALTS_PER_PARTITION}) AS salts"
            ),
            expr("left_rows >= right_rows AS left_is_larger"),
        )
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    nulls_match: bool,
) -> DataFrame:
    # Repartition explicitly, or the small inputs would lead Spark to broadcast or coalesce.
    num_partitions = SHUFFLE_PARTITIONS.get(left.sparkSession)
    salted_left, salted_right = (
        _add_salt(
            side if nulls_match else side.dropna(subset=list(keys)),
            hot_keys,
            keys,
            is_larger_sql,
        )
        .withColumn(_SALT, struct(*keys, _SALT))
        .repartition(num_partitions, _SALT)
        for side, is_larger_sql in (
            (left, "left_is_larger"),
            (right, "NOT left_is_larger"),
        )
    )
    joined = salted_left.join(salted_right.drop(*keys), _SALT)
    return joined.select(_equi_join(left, right, keys, nulls_match).columns)


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], is_larger_sql: str
) -> DataFrame:
    columns_sql = ", ".join(f"`{name}`" for name in df.columns)
    salts = expr(f"""
        CASE WHEN salts IS NULL THEN array(0)
             WHEN {is_larger_sql} THEN array(pmod(xxhash64({columns_sql}), salts))
             ELSE sequence(0, salts - 1)
        END
    """)
    with_salt_counts = _equi_join(
        df, broadcast(hot_keys), keys, nulls_match=True, how="left"
    )
    return with_salt_counts.select(*df.columns, explode(salts).alias(_SALT))
