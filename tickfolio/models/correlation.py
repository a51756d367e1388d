"""Find highly correlated asset pairs using locality-sensitive hashing (LSH).

Each asset gets one bit per random hyperplane: the sign of its vector's projection (Charikar, 2002).
Two vectors at an angle a differ in a bit with probability a / pi. A self-join pairs assets that match
on a whole band of bits, and the Hamming distance of a longer sketch filters out chance collisions.
Only the remaining candidates are compared in full, so every reported correlation is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.models.vectors import (
    MIN_RETURNS,
    ReturnSpace,
    return_histories,
    to_list_array,
)
from tickfolio.operators.skew import PAIRING_FAN_OUT, HotKeys
from tickfolio.workspace import materialize

SEED = 20_240_101
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS

# Each asset is projected on thousands of hyperplanes, so limit the number of assets hashed at a time.
ASSETS_PER_CHUNK = 256


@dataclass(frozen=True)
class Banding:
    """LSH parameters: band count, bits per band, and maximum Hamming distance between candidate sketches."""

    bands: int
    bits: int
    max_distance: int

    @classmethod
    def plan(cls, asset_count: int, threshold: float, recall: float) -> "Banding":
        """Choose parameters that achieve ``recall`` at the threshold, and higher recall above it.

        Bits per band grow with the asset count to limit bucket collisions between unrelated assets.
        """
        mismatch_prob = math.acos(threshold) / math.pi
        bits = max(8, math.ceil(math.log2(asset_count + 1)))
        bands = math.ceil(-math.log1p(-recall) / (1 - mismatch_prob) ** bits)
        distance_stddev = math.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        return cls(
            bands, bits, math.ceil(SKETCH_BITS * mismatch_prob + 4 * distance_stddev)
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ASSETS_PER_CHUNK):
            yield batch.slice(start, ASSETS_PER_CHUNK)


def _hash_assets(
    histories: DataFrame, space: ReturnSpace, banding: Banding
) -> DataFrame:
    """Compute each asset's ``sketch`` and its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plane_count = SKETCH_BITS + banding.bands * banding.bits
        planes = np.random.default_rng(SEED).standard_normal(
            (len(space.days), plane_count)
        )
        bit_weights = 1 << np.arange(banding.bits)
        band_offsets = np.arange(banding.bands) << banding.bits
        for batch in _chunk_batches(batches):
            sign_bits = space.matrix(batch["date"], batch["daily_return"]) @ planes > 0
            sketches = np.packbits(sign_bits[:, :SKETCH_BITS], axis=1).view(np.int64)
            buckets = (
                sign_bits[:, SKETCH_BITS:].reshape(-1, banding.bands, banding.bits)
                @ bit_weights
                + band_offsets
            )
            yield pa.record_batch(
                {
                    "asset_id": batch["asset_id"],
                    "sketch": to_list_array(sketches),
                    "buckets": to_list_array(buckets),
                }
            )

    return histories.mapInArrow(
        hash_batches, "asset_id bigint, sketch array<bigint>, buckets array<bigint>"
    )


def _find_candidate_pairs(hashed: DataFrame, banding: Banding) -> DataFrame:
    def explode_buckets(side: str) -> DataFrame:
        return hashed.select(
            F.explode("buckets").alias("bucket"),
            F.col("asset_id").alias(f"asset_{side}"),
            F.col("sketch").alias(side),
        )

    distance = sum(
        F.bit_count(F.col("a")[word].bitwiseXOR(F.col("b")[word]))
        for word in range(SKETCH_WORDS)
    )
    return (
        HotKeys.find(explode_buckets("a"), "bucket", PAIRING_FAN_OUT)
        .join(
            explode_buckets("a"),
            explode_buckets("b").hint("merge"),
            spread_by="asset_a",
        )
        .filter(
            (F.col("asset_a") < F.col("asset_b")) & (distance <= banding.max_distance)
        )
        .select("asset_a", "asset_b")
        .distinct()
    )


def correlated_assets(
    returns: DataFrame,
    threshold: float = 0.85,
    recall: float = 0.99,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Return ``asset_a``, ``asset_b`` and their ``correlation`` for pairs at or above the threshold."""
    histories, space = return_histories(returns, min_returns)
    banding = Banding.plan(histories.count(), threshold, recall)
    pairs = _find_candidate_pairs(
        materialize(_hash_assets(histories, space, banding)), banding
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            histories.toDF(f"asset_{side}", f"dates_{side}", f"returns_{side}"),
            f"asset_{side}",
        )

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                space.matrix(batch[f"dates_{side}"], batch[f"returns_{side}"])
                for side in ("a", "b")
            )
            correlation = np.minimum(np.einsum("ij,ij->i", left, right), 1.0)
            yield batch.select(["asset_a", "asset_b"]).append_column(
                "correlation", pa.array(correlation)
            )

    correlations = pairs.mapInArrow(
        correlate, "asset_a bigint, asset_b bigint, correlation double"
    )
    return correlations.filter(F.col("correlation") >= threshold)
