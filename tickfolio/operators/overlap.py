"""Exact Jaccard similarity join on portfolios' asset sets, without an all-pairs comparison.

1. Deduplicate portfolios with identical asset sets.
2. Hash-partition large sets into segments by asset. If two sets meet the threshold, so does at
   least one pair of corresponding segments, and no row has to hold an entire large set.
3. Apply prefix filtering, with each segment's assets sorted by ascending frequency. Two segments that
   meet the threshold share two assets in their prefixes, so only those asset pairs are used as join
   keys. A universally held asset, such as a cash fund, sorts last and stays out of the join keys.
4. Verify each candidate pair by computing its exact overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.operators.components import connected_components
from tickfolio.operators.skew import PAIRING_FAN_OUT, HotKeys, with_group_aggregates
from tickfolio.workspace import materialize

DEFAULT_THRESHOLD = 0.7
DEFAULT_MIN_ASSETS = 5

# Upper bound on the average number of assets per segment.
ASSETS_PER_SEGMENT = 32

# Number of pivot sets per hot signature; the other sets are compared with these in the first pass.
PIVOTS_PER_SIGNATURE = 3


def _ceil_share(ratio: Fraction, size: Column) -> Column:
    """Return ``ceil(ratio * size)`` using integer arithmetic."""
    return F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _segment_count(size: Column) -> Column:
    """Return a power-of-two segment count, so counts for similarly sized sets match or differ by a factor of two."""
    return F.pow(
        2, F.greatest(F.ceil(F.log2(size / ASSETS_PER_SEGMENT)), F.lit(0))
    ).cast("bigint")


def _asset_sets(holdings: DataFrame, min_assets: int) -> DataFrame:
    """Return each portfolio's ``size`` and ``set_id``, the lowest portfolio id with an identical asset set.

    Portfolios with fewer than ``min_assets`` assets are not deduplicated.
    """
    size = F.count("*")
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "asset_id")).alias(f"hash_{seed}")
            for seed in (1, 2)
        ),
        F.when(size < min_assets, F.col("portfolio_id")).alias("alone"),
    )
    fingerprints = holdings.groupBy("portfolio_id").agg(
        size.alias("size"), fingerprint.alias("fingerprint")
    )
    portfolio_sets = with_group_aggregates(
        fingerprints, "fingerprint", "portfolio_id", set_id=F.min("portfolio_id")
    )
    return materialize(portfolio_sets.select("portfolio_id", "set_id", "size"))


def _split_into_segments(
    holdings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split each set using the segment counts for both its own size and its smallest possible match."""
    members = holdings.select(F.col("portfolio_id").alias("set_id"), "asset_id")
    size = F.col("size")
    segment_counts = F.array_distinct(
        F.array(_segment_count(size), _segment_count(_ceil_share(threshold, size)))
    )
    assets_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "asset_id")))[
        "asset_id"
    ]
    return materialize(
        with_group_aggregates(members, "asset_id", "set_id", holders=F.count("*"))
        .join(sets, "set_id")
        .withColumn("pieces", F.explode(segment_counts))
        .groupBy(
            "set_id",
            "size",
            "pieces",
            F.pmod(F.xxhash64("asset_id"), "pieces").alias("piece"),
        )
        .agg(assets_by_frequency.alias("assets"))
    )


def _signatures(segments: DataFrame, min_overlap: Fraction, side: str) -> DataFrame:
    """Generate a join key for each asset pair in a segment's prefix, sized for the ``min_overlap`` fraction."""
    length = F.size("assets")
    prefix = F.when(length == 1, F.concat("assets", "assets")).otherwise(
        F.slice(
            "assets", 1, (length - _ceil_share(min_overlap, length) + 2).cast("int")
        )
    )
    return (
        segments.withColumn("leading", prefix)
        .select("*", F.posexplode("leading").alias("place", "second"))
        .select("*", F.explode(F.slice("leading", 1, F.col("place"))).alias("first"))
        .select(
            F.xxhash64("pieces", "first", "second").alias("signature"),
            F.struct(length.alias("length"), "set_id", "size").alias(side),
        )
    )


@dataclass(frozen=True)
class _Search:
    """Precomputed inputs for a similarity search: the asset sets, their segments and both sides of the join."""

    threshold: Fraction
    portfolios: DataFrame
    pieces: DataFrame
    shorter: DataFrame
    longer: DataFrame
    crowded: HotKeys

    @classmethod
    def prepare(
        cls, holdings: DataFrame, threshold: float, min_assets: int
    ) -> "_Search":
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not Fraction(1, 2) < ratio <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1")
        portfolios = _asset_sets(holdings, min_assets)
        distinct_sets = portfolios.filter(
            (F.col("portfolio_id") == F.col("set_id")) & (F.col("size") >= min_assets)
        )
        segments = _split_into_segments(
            holdings, distinct_sets.drop("portfolio_id"), ratio
        )
        # The overlap covers a larger fraction of the shorter segment, so that side needs fewer signatures.
        shorter = _signatures(segments, 2 * ratio / (1 + ratio), "a")
        longer = _signatures(segments, ratio, "b")
        return cls(
            ratio,
            portfolios,
            segments,
            shorter,
            longer,
            HotKeys.find(longer, "signature", PAIRING_FAN_OUT),
        )

    def similar_sets(
        self, shorter: DataFrame, longer: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Return pairs of sets that share a signature and meet the threshold, with their exact overlap."""
        min_size = F.least("a.size", "b.size")
        max_size = F.greatest("a.size", "b.size")
        candidates = (
            self.crowded.join(longer, shorter, spread_by="b", also_on=also_on)
            .filter(
                (F.col("a") < F.col("b"))
                & (min_size >= _ceil_share(self.threshold, max_size))
            )
            .select(
                F.least("a.set_id", "b.set_id").alias("set_a"),
                F.greatest("a.set_id", "b.set_id").alias("set_b"),
                _segment_count(min_size).alias("pieces"),
                (min_size + max_size).alias("both_sizes"),
            )
            .distinct()
        )

        def get_segments(side: str) -> DataFrame:
            return self.pieces.drop("size").withColumnsRenamed(
                {"set_id": f"set_{side}", "assets": f"assets_{side}"}
            )

        intersection_size = F.col("shared_assets")
        union_size = F.col("both_sizes") - F.col("shared_assets")
        return (
            candidates.join(get_segments("a"), ["set_a", "pieces"])
            .join(get_segments("b"), ["set_b", "pieces", "piece"])
            .groupBy("set_a", "set_b", "both_sizes")
            .agg(
                F.sum(F.size(F.array_intersect("assets_a", "assets_b"))).alias(
                    "shared_assets"
                )
            )
            .filter(intersection_size >= _ceil_share(self.threshold, union_size))
            .select(
                "set_a",
                "set_b",
                intersection_size,
                (intersection_size / union_size).alias("similarity"),
            )
        )


def similar_portfolios(
    holdings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_assets: int = DEFAULT_MIN_ASSETS,
) -> DataFrame:
    """Return all portfolio pairs whose asset sets have a Jaccard similarity of at least ``threshold``."""
    search = _Search.prepare(holdings, threshold, min_assets)
    duplicate_sets = search.portfolios.filter(
        F.col("portfolio_id") != F.col("set_id")
    ).select(
        F.col("set_id").alias("set_a"),
        F.col("set_id").alias("set_b"),
        F.col("size").alias("shared_assets"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = search.similar_sets(search.shorter, search.longer).unionByName(
        duplicate_sets.distinct()
    )
    hot_sets = HotKeys.find(search.portfolios, "set_id", PAIRING_FAN_OUT)
    for side in ("a", "b"):
        members = search.portfolios.select("set_id", F.col("portfolio_id").alias(side))
        pairs = hot_sets.join(
            members, pairs.withColumn("set_id", F.col(f"set_{side}")), spread_by=side
        )
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("portfolio_a"),
        F.greatest("a", "b").alias("portfolio_b"),
        "shared_assets",
        "similarity",
    )


def _with_family_id(df: DataFrame, set_id_col: str, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col(set_id_col) == F.col("node"), "left")
    return joined.select(
        *df.columns, F.coalesce("component", set_id_col).alias("family_id")
    )


def _find_set_components(search: _Search) -> DataFrame:
    """Find the connected components of similar sets without comparing all pairs of near-duplicates.

    For each hot signature, the first pass compares all sets with a few pivots, which groups
    near-duplicates into one family. Sets in the largest family are already connected, so the second
    pass compares all pairs except those within it. No edge that affects connectivity is missed.
    """
    if not search.crowded:
        return connected_components(
            search.similar_sets(search.shorter, search.longer), "set_a", "set_b"
        )

    is_hot = search.crowded.is_hot()
    # A segment is only compared with longer ones, so give pivots length 0 to compare them with all segments.
    pivot = F.col("a").withField("length", F.lit(0))
    samples = F.array(
        *(
            F.min_by(pivot, F.xxhash64(F.lit(seed), "a"))
            for seed in range(PIVOTS_PER_SIGNATURE)
        )
    )
    pivots = (
        search.shorter.filter(is_hot)
        .groupBy("signature")
        .agg(F.explode(samples).alias("a"))
    )
    initial_edges = search.similar_sets(
        search.shorter.filter(~is_hot).unionByName(pivots), search.longer
    )
    components = connected_components(initial_edges, "set_a", "set_b")

    shorter = _with_family_id(search.shorter.filter(is_hot), "a.set_id", components)
    longer = _with_family_id(search.longer.filter(is_hot), "b.set_id", components)
    family_sizes = longer.groupBy("signature", "family_id").count()
    largest_families = family_sizes.groupBy("signature").agg(
        F.max_by("family_id", "count").alias("main")
    )
    # One row per hot key, so the broadcast size is bounded.
    main_families = F.broadcast(materialize(largest_families))
    in_main_family = F.col("family_id") == F.col("main")
    match_flags = F.explode(
        F.when(in_main_family, F.lit([False])).otherwise(F.lit([False, True]))
    )
    remaining_edges = search.similar_sets(
        shorter.join(main_families, "signature").select(
            "signature", "a", match_flags.alias("b_in_main")
        ),
        longer.join(main_families, "signature").select(
            "signature", "b", in_main_family.alias("b_in_main")
        ),
        also_on=["b_in_main"],
    )
    return connected_components(
        components.union(remaining_edges.select("set_a", "set_b")), "node", "component"
    )


def portfolio_families(
    holdings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_assets: int = DEFAULT_MIN_ASSETS,
) -> DataFrame:
    """Group portfolios into connected components of ``similar_portfolios``, identified by their lowest portfolio id."""
    search = _Search.prepare(holdings, threshold, min_assets)
    families = _with_family_id(
        search.portfolios, "set_id", _find_set_components(search)
    )
    families_with_size = with_group_aggregates(
        families, "family_id", "portfolio_id", family_size=F.count("*")
    )
    return families_with_size.select("portfolio_id", "family_id", "family_size")
