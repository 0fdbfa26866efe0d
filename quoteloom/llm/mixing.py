"""Mix data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is sampled
following Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document
gets an exponential key divided by its quality, and documents are selected in key order until the
budget is reached.

The result is a plan with one row per source, so applying it does not shuffle the text. Input rows
have the columns ``doc_id, source, size, quality``; a null source is treated as a regular source.
No Python code runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quoteloom.llm.corpus import text_or_empty
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.interpolation import with_position
from quoteloom.operators.joins import join_lookup
from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.scratch import materialize

_QUALITY_RANGE = (1e-12, 1e12)


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality() -> Column:
    """Return a quality score from 0 to 1, the product of three heuristics for natural prose.

    The factors are the fraction of lowercase or caseless letters and whitespace, raised to the fourth
    power; the fraction of distinct lines; and a length factor that equals 0.5 at 200 characters.
    """
    text = text_or_empty()
    length = F.length(text).cast("double")
    non_prose_chars = F.length(regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]++", ""))
    lines = array_remove(split(text, "\n"), "")
    distinct_line_ratio = (F.size(array_distinct(lines)) + 1) / (F.size(lines) + 1)
    return (
        (1 - non_prose_chars / (length + 1)) ** 4
        * distinct_line_ratio
        * length
        / (length + 200)
    )


def measure_documents(docs: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Materialise the narrow projection of ``docs`` needed to plan a mix."""
    rows = docs.select("doc_id", "source", size.alias("size"), quality.alias("quality"))
    return materialize(rows)


@dataclass(frozen=True)
class Mix:
    """Per-source sampling plan: ``source_size``, ``target``, full ``epochs`` and cutoff ``last_key``."""

    plan: DataFrame
    seed: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        budget_ratio: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> "Mix":
        """Allocate a budget of ``budget_ratio`` times the total size across sources by weight.

        ``weights`` is either a mapping by source name, where omitted sources get weight 0, or a
        sequence cycled over the sources in code point order, nulls last. Each source is capped at
        ``max_epochs`` times its size, and the excess is redistributed. Documents are never split, so
        a source misses its target by at most half a document. Null and negative sizes count as 0.
        """
        size = greatest("size", lit(0)).alias("size")
        keyed = rows.select(
            _source_join_key(), size, _sampling_key(col("quality"), seed)
        )
        # For any quality distribution, a band holds less than 1 / num_partitions of its source.
        num_partitions = SHUFFLE_PARTITIONS.get(rows.sparkSession)
        keyed = keyed.withColumn("band", floor(log("key") * num_partitions))
        aggregates = (F.sum("size").alias("size"), F.max("key").alias("key"))
        bands = materialize(keyed.groupBy("origin", "band").agg(*aggregates))
        sources = bands.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = _with_targets(
            _with_weights(sources, weights), budget_ratio, max_epochs
        )
        plan = targets.join(_find_cutoff_keys(keyed, bands, targets), "origin", "left")
        columns = ("origin", "source_size", "target", "epochs", "last_key")
        return cls(materialize(plan.select(*columns)), seed)

    def decide(self, rows: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, copies, source`` for each row.

        The sampling key depends only on id, quality and seed, so results are deterministic and
        duplicate rows get the same outcome. Documents with null, NaN or non-positive quality rank
        last. An empty text has size 0 and contributes nothing; a long one is never split. Other
        columns are ignored, and empty input gives empty output.
        """
        size = greatest("size", lit(0)).cast("long").alias("size")
        keyed = rows.select(
            "doc_id", size, _source_join_key(), _sampling_key(col("quality"), self.seed)
        )
        return self._with_copies(keyed).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "origin.source",
        )

    def draw(self, docs: DataFrame, quality: Column) -> DataFrame:
        """Return the mixed corpus, emitting each row with all its columns once per sampled copy."""
        row_struct = struct("*").alias("row")
        keyed = docs.select(
            _source_join_key(), _sampling_key(quality, self.seed), row_struct
        )
        explode_copies = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(keyed).select("row", explode_copies).select("row.*")

    def _with_copies(self, keyed: DataFrame) -> DataFrame:
        copies = expr("int(epochs + if(key <= last_key, 1, 0))")
        return join_lookup(keyed, self.plan, ["origin"]).withColumn("copies", copies)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_key(quality: Column, seed: int) -> Column:
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    weight = least(
        greatest(nanvl(quality.cast("double"), min_quality), min_quality), max_quality
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return (-log(uniform) / weight).alias("key")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(value >= 0 for value in values):
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        source_keys = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight = get(
            lit([0.0, *values]), array_position(source_keys, col("origin")).cast("int")
        )
    else:
        sort_cols = ["unnamed", "name"]
        name = col("origin.source")
        sources = sources.withColumns({"unnamed": name.isNull(), "name": name})
        sources = with_position(sources, Chunks.of(sources, None, sort_cols), sort_cols)
        weight = get(lit(values), (col("pos") % len(values)).cast("int"))
    return materialize(sources.select("origin", "source_size", weight.alias("weight")))


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Set targets by water-filling: raise the size per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining = budget_ratio * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    return (
        sources.withColumn("target", least(cap, weight * level))
        .withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
        .withColumn("budget", expr("target - epochs * source_size"))
    )


def _find_cutoff_keys(
    keyed: DataFrame, bands: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source, find the key at which the cumulative size is closest to the budget.

    Prefix sums are computed over key bands first, then over the rows of the band with the cutoff.
    """
    band_window = Window.partitionBy("origin").orderBy("band")
    preceding_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    cutoff_bands = materialize(
        bands.withColumn(
            "before", coalesce(F.sum("size").over(preceding_bands), lit(0))
        )
        .withColumn("key_before", F.max("key").over(preceding_bands))
        .join(targets.select("origin", "budget"), "origin")
        .filter("before < budget AND budget <= before + size")
        .selectExpr("origin", "band", "budget - before AS wanted", "key_before")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("origin").orderBy("key"))
    cutoff_at_row = struct(F.abs(cumulative_size - col("wanted")).alias("miss"), "key")
    cutoff_before_band = struct(
        col("wanted").alias("miss"), col("key_before").alias("key")
    )
    return (
        join_lookup(keyed, cutoff_bands, ["origin", "band"])
        .select("origin", least(cutoff_at_row, cutoff_before_band).alias("stop"))
        .groupBy("origin")
        .agg(F.min("stop")["key"].alias("last_key"))
    )
