"""Predict an asset's sector from its returns with a nearest-centroid classifier.

A sector's centroid is the sum of its members' return vectors, and each asset is assigned the sector
whose centroid it correlates with most. A labelled asset is excluded from its own sector's centroid,
which prevents label leakage and lets the predictions serve as leave-one-out validation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.models.vectors import (
    MIN_RETURNS,
    ReturnSpace,
    return_histories,
    to_list_array,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from tickfolio.operators.skew import union_all
from tickfolio.workspace import materialize

# Centroids are sent to tasks in blocks of about this many elements. Each block takes one pass over the assets.
BLOCK_ENTRIES = 2**19

_ASSETS_PER_CHUNK = 1024


def _centroids(labelled: DataFrame, space: ReturnSpace) -> DataFrame:
    """Return each ``sector`` with its number of ``members`` and their summed ``vector``."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = space.matrix(batch["date"], batch["daily_return"])
            yield pa.record_batch(
                {"sector": batch["sector"], "vector": to_list_array(matrix)}
            )

    by_sector = labelled.mapInArrow(
        vectorize, "sector string, vector array<double>"
    ).groupBy("sector")
    return by_sector.agg(
        F.count("*").alias("members"), vector_sum("vector").alias("vector")
    )


def _nearest_sectors(
    histories: DataFrame, space: ReturnSpace, centroids: pa.Table
) -> DataFrame:
    """Return each asset's nearest ``candidate`` among ``centroids`` and its ``distance`` (negated correlation)."""
    sectors = centroids["sector"].combine_chunks()
    member_counts = centroids["members"].to_numpy()
    sums = to_matrix(centroids["vector"], len(space.days))

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_centroids = normalize_rows(sums).T
        for batch in (
            chunk
            for full_batch in batches
            for chunk in pa.table(full_batch).to_batches(_ASSETS_PER_CHUNK)
        ):
            vectors = space.matrix(batch["date"], batch["daily_return"])
            scores = vectors @ unit_centroids
            labels = pc.index_in(batch["sector"], sectors).fill_null(-1).to_numpy()
            rows = np.flatnonzero(labels >= 0)
            true_labels = labels[rows]
            held_out_scores = np.einsum(
                "ij,ij->i",
                vectors[rows],
                normalize_rows(sums[true_labels] - vectors[rows]),
            )
            scores[rows, true_labels] = np.where(
                member_counts[true_labels] > 1, held_out_scores, -np.inf
            )
            nearest = {
                "distance": -scores.max(axis=1),
                "candidate": sectors.take(scores.argmax(axis=1)),
            }
            yield pa.record_batch({"asset_id": batch["asset_id"], **nearest}).filter(
                np.isfinite(nearest["distance"])
            )

    return histories.mapInArrow(
        find_nearest, "asset_id bigint, distance double, candidate string"
    )


def predict_sectors(
    returns: DataFrame, assets: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return ``asset_id``, ``sector`` and ``predicted_sector`` for the given assets that have enough returns."""
    histories, space = return_histories(
        returns.join(assets, "asset_id", "left_semi"), min_returns, keep_flat=True
    )
    histories = histories.join(assets.select("asset_id", "sector"), "asset_id")
    centroids = materialize(
        _centroids(histories.filter(F.col("sector").isNotNull()), space)
    )
    num_blocks = math.ceil(centroids.count() * len(space.days) / BLOCK_ENTRIES)

    candidates = []
    for block in range(num_blocks):
        block_centroids = (
            centroids.filter(F.pmod(F.xxhash64("sector"), num_blocks) == block)
            .toArrow()
            .sort_by("sector")
        )
        if len(block_centroids):
            candidates.append(
                materialize(_nearest_sectors(histories, space, block_centroids))
            )
    labels = histories.select("asset_id", "sector")
    if not candidates:
        return labels.withColumn("predicted_sector", F.lit(None).cast("string"))
    prediction = F.min(F.struct("distance", "candidate"))["candidate"].alias(
        "predicted_sector"
    )
    return labels.join(
        union_all(candidates).groupBy("asset_id").agg(prediction), "asset_id", "left"
    )


def held_out_accuracy(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the prediction accuracy on labelled assets and the number of labelled assets."""
    is_correct = F.col("predicted_sector").eqNullSafe(F.col("sector"))
    labelled = predictions.filter(F.col("sector").isNotNull())
    return tuple(labelled.agg(F.avg(is_correct.cast("double")), F.count("*")).first())
