"""Peer groups of portfolios with a similar mix of asset classes and sectors, by k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickfolio.functions.ratios import to_basis_points
from tickfolio.operators.ordering import with_rank
from tickfolio.operators.skew import HotKeys, salted_join
from tickfolio.workspace import materialize

logger = logging.getLogger(__name__)

SEED = 7
MAX_ITERATIONS = 200
MAX_ATTEMPTS = 5

# Iteration stops once no centre moves further than this. A mix sums to 1.
CENTRE_TOLERANCE = 1e-3

MIXES_PER_PARTITION = 25_000


def portfolio_mixes(holdings: DataFrame, assets: DataFrame) -> DataFrame:
    """Each portfolio's ``mix``: the ``share`` of its weight in each pair of asset class and sector that it holds.

    The pairs are numbered from 0 as ``place``. Portfolios whose weights do not sum to more than 0 have no mix.
    """
    categorised = assets.select(
        "asset_id", F.to_json(F.array("asset_class", "sector")).alias("category")
    )
    categories = materialize(
        categorised.select("category").distinct().withColumn("all", F.lit(0))
    )
    places = with_rank(categories, ["all"], F.col("category"), "category")
    placed = salted_join(categorised, places, "category", spread_by="asset_id")
    weights = (
        salted_join(holdings, placed, "asset_id", spread_by="portfolio_id")
        .groupBy("portfolio_id", (F.col("rank") - 1).cast("int").alias("place"))
        .agg(F.sum(to_basis_points(F.col("weight_pct"))).alias("share"))
        .filter(F.col("share") != 0)
    )
    mix = F.transform(
        "mix", lambda entry: entry.withField("share", entry["share"] / F.col("weight"))
    )
    return (
        weights.groupBy("portfolio_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "share"))).alias("mix"),
            F.sum("share").alias("weight"),
        )
        .filter(F.col("weight") > 0)
        .select("portfolio_id", mix.alias("mix"))
    )


def _sparse_vector(size: int) -> Column:
    """The ``mix`` as a sparse vector. No function builds one, but the JSON reader fills any type from its fields."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": F.col("mix.place"),
        "values": F.col("mix.share"),
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Each portfolio's Euclidean ``distance`` from its cluster's mean, from only the entries that it has."""
    entries = assigned.select("portfolio_id", "cluster", F.inline("mix"))
    # Sizes and lengths have one row per cluster, so their broadcasts are bounded.
    sums = entries.groupBy("cluster", "place").agg(F.sum("share").alias("mean"))
    means = sums.join(F.broadcast(assigned.groupBy("cluster").count()), "cluster")
    means = materialize(
        means.select("cluster", "place", (F.col("mean") / F.col("count")).alias("mean"))
    )
    # Decimals add up alike in any order, so a mix with all of its cluster's entries leaves exactly 0.
    mean_square = F.sum((F.col("mean") ** 2).cast("decimal(27, 22)"))
    own = (
        HotKeys.find(entries, "place")
        .join(entries, means, "portfolio_id", also_on=["cluster"])
        .groupBy("portfolio_id", "cluster")
        .agg(
            F.sum((F.col("share") - F.col("mean")) ** 2).alias("apart"),
            mean_square.alias("covered"),
        )
    )
    lengths = means.groupBy("cluster").agg(mean_square.alias("length"))
    distance = F.sqrt(
        F.col("apart") + (F.col("length") - F.col("covered")).cast("double")
    )
    return own.join(F.broadcast(lengths), "cluster").select(
        "portfolio_id", "cluster", distance.alias("distance")
    )


def cluster_portfolio_styles(
    holdings: DataFrame, assets: DataFrame, clusters: int = 8
) -> DataFrame:
    """Each portfolio's ``cluster``, and its ``distance`` from that cluster's mean mix.

    Equal mixes are fitted once, with their number as weight. They are laid out by content alone,
    so the seeded start, and with it the result, does not depend on how the input is divided.
    """
    mixes = materialize(portfolio_mixes(holdings, assets))
    distinct = mixes.groupBy("mix").agg(F.count("*").cast("double").alias("portfolios"))
    distinct_count, last_place = distinct.agg(
        F.count("*"), F.max(F.array_max("mix.place"))
    ).first()
    if distinct_count <= 1:
        return mixes.select(
            "portfolio_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    features = _sparse_vector(last_place + 1)
    laid_out = distinct.repartition(
        -(-distinct_count // MIXES_PER_PARTITION), "mix"
    ).sortWithinPartitions("mix")
    points = materialize(laid_out.select("portfolios", features.alias("features")))

    kmeans = KMeans(
        k=clusters,
        weightCol="portfolios",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
    )
    # A centre can end up without members; another start then fills all clusters.
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(SEED + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            clusters, distinct_count
        ):
            break
    else:
        logger.warning("Not all of the %d clusters have members", clusters)
    return _with_distances(
        materialize(
            model.transform(mixes.withColumn("features", features)).drop("features")
        )
    )
