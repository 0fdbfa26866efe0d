"""Find instruments with similar returns by locality-sensitive hashing (LSH), not an all-pairs scan.

Two vectors lie on the same side of a random hyperplane with probability ``1 - angle / pi``
(Charikar, 2002). Hyperplanes are grouped into bands, and only instruments that match on a whole
band are compared. That comparison shuffles a 128-byte sketch instead of the returns. Returns are
joined only to candidate pairs whose sketches are close, and those pairs are verified exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from quoteloom.operators.daily import collect_return_series
from quoteloom.operators.joins import skew_join
from quoteloom.operators.ragged import Ragged, build_day_matrix
from quoteloom.operators.tiles import TilePair, assign_tiles, compare_tiles
from quoteloom.sources.scratch import materialize

MIN_RETURNS = 20

_MIN_BAND_BITS = 4
_SKETCH_BITS = 1_024

# Standard deviations by which a Hamming distance may exceed its expected value at the threshold.
_SKETCH_MARGIN = 4


def find_similar_pairs(
    returns: DataFrame,
    min_similarity: float = 0.8,
    miss_rate: float = 0.01,
    bucket_size: int = 64,
) -> DataFrame:
    """Find instrument pairs whose returns have a cosine similarity of at least ``min_similarity``.

    Missing daily returns count as 0. Every reported similarity is exact. A pair right at the
    threshold is missed with a probability of about ``miss_rate``, and closer pairs far less often.
    Larger buckets need fewer bands but more sketch comparisons.
    """
    vectors = materialize(collect_return_series(returns, MIN_RETURNS, moving_only=True))
    bands, bits = choose_lsh_parameters(
        vectors.count() / bucket_size, min_similarity, miss_rate
    )
    schema = "instrument string, buckets array<bigint>, sketch array<bigint>"
    signatures = materialize(
        vectors.mapInArrow(partial(_compute_signatures, bands=bands, bits=bits), schema)
    )
    bucketed = signatures.select(
        "instrument", "sketch", posexplode("buckets").alias("band", "bucket")
    )

    find_candidates = partial(
        _find_candidate_pairs, limit=_sketch_limit(min_similarity)
    )
    group_cols = ["band", "bucket"]
    pair_schema = "instrument_a string, instrument_b string"
    pairs = compare_tiles(
        assign_tiles(bucketed, group_cols), group_cols, find_candidates, pair_schema
    )
    pairs = materialize(pairs.distinct())
    for side in "ab":
        join_key = f"instrument_{side}"
        history = vectors.selectExpr(
            f"instrument AS {join_key}", f"struct(days, values) AS {side}"
        )
        pairs = skew_join(pairs, history, [join_key])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = _cosine_similarities(batch["a"], batch["b"])
            candidates = batch.select(["instrument_a", "instrument_b"])
            scored = candidates.append_column("similarity", pa.array(similarities))
            yield scored.filter(similarities >= min_similarity)

    return pairs.mapInArrow(verify_candidates, f"{pair_schema}, similarity double")


def choose_lsh_parameters(
    num_buckets: float, min_similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and bits per band for the target bucket count and miss rate."""
    bits = max(math.ceil(math.log2(max(num_buckets, 1))), _MIN_BAND_BITS)
    collision_prob = min(
        (1 - math.acos(min_similarity) / math.pi) ** bits, 1 - miss_rate
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], bands: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix, days = build_day_matrix(batch, 0.0)
        # Seed by day so that all tasks use the same hyperplanes, whichever days their batches hold.
        rngs = map(np.random.default_rng, days.astype(np.uint32))
        hyperplanes = np.stack(
            [rng.standard_normal(_SKETCH_BITS + bands * bits) for rng in rngs]
        )
        sketch, band_bits = np.hsplit(matrix @ hyperplanes > 0, [_SKETCH_BITS])
        yield pa.record_batch(
            {
                "instrument": batch["instrument"],
                "buckets": list(
                    band_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits))
                ),
                "sketch": list(np.packbits(sketch, axis=1).view(np.int64)),
            }
        )


def _sketch_limit(min_similarity: float) -> float:
    flip_prob = math.acos(min_similarity) / math.pi
    return _SKETCH_BITS * flip_prob + _SKETCH_MARGIN * math.sqrt(
        _SKETCH_BITS * flip_prob * (1 - flip_prob)
    )


def _find_candidate_pairs(tiles: TilePair, limit: float) -> pa.Table:
    words = Ragged.of(tiles.members["sketch"]).values.view(np.uint64)
    hamming_distances = np.zeros((len(tiles.left), len(tiles.right)), np.int16)
    for word in words.reshape(len(tiles.members), -1).T:
        hamming_distances += np.bitwise_count(
            word[tiles.left, None] ^ word[tiles.right]
        )
    return pa.table(tiles.named(*tiles.pairs(hamming_distances <= limit)))


def _cosine_similarities(a: pa.StructArray, b: pa.StructArray) -> np.ndarray:
    matrix = build_day_matrix(
        pa.RecordBatch.from_struct_array(pa.concat_arrays([a, b])), 0.0
    )[0]
    left, right = np.vsplit(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), 2)
    return np.minimum((left * right).sum(axis=1), 1)
