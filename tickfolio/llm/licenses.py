"""License notice detection: MinHash LSH over sliding windows finds candidates, and containment verifies them.

Texts and templates are represented as sets of word shingles. Each template has a *stride*, a power of two slightly
above its length. Windows are two strides long and advance by one stride, so every occurrence fits entirely in some
window. Shingles that appear in no template cannot contribute to containment and are filtered out first. This empties
nearly all windows of ordinary text and can only increase the similarity of the rest.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.llm.corpus import select_document_texts, tokenize_words, integer_divide
from tickfolio.llm.license_templates import TEMPLATES
from tickfolio.llm.staging import broadcast_if_small
from tickfolio.workspace import materialize

# Allow an occurrence to exceed its template's length by this factor, to fit inserted names or years.
_WINDOW_LENGTH_FACTOR = 1.25


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. A window matches if it contains ``min_containment`` of a template's ``width``-word shingles.

    Each LSH band has ``band_rows`` hashes, and ``max_miss`` bounds the false negative rate for matching windows.
    """

    width: int = 3
    min_containment: float = 0.8
    band_rows: int = 2
    max_miss: float = 1e-4

    def bands(self, stride: int, template_size: int) -> int:
        """Return the band count needed in the worst case: a window that barely matches and is full of other shingles."""
        intersection_size = self.min_containment * template_size
        jaccard = intersection_size / (2 * stride + template_size - intersection_size)
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-(jaccard**self.band_rows))
        )


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its license ``matches``, best first.

    Each match has ``license``, ``containment``, ``first_word`` and ``last_word``. One match is kept per license, ranked
    by highest containment, then shortest span, then earliest position. A match is suppressed if a better one overlaps
    it, since notices for two versions of a license differ by one word. Matching ignores case and punctuation.

    Null, empty or too-short texts have no matches. Null and duplicate ids are handled by ``deduplicate_by_id``, and
    empty input returns no rows.
    """
    template_shingles = materialize(
        _prepare_templates(documents.sparkSession, templates, config)
    )
    # Safe to collect: there is only one row per power of two.
    min_sizes = dict(
        template_shingles.groupBy("stride").agg(F.min(F.size("wanted"))).collect()
    )
    if not min_sizes or not all(min_sizes.values()):
        raise ValueError(
            f"there must be templates, each of at least {config.width} words"
        )
    n_bands = _lookup_by_stride(
        {stride: config.bands(stride, size) for stride, size in min_sizes.items()}
    )

    texts = select_document_texts(documents)
    windows = _build_windows(texts, template_shingles, config).filter(
        F.size("found") / _lookup_by_stride(min_sizes) >= config.min_containment
    )
    windows = materialize(windows)
    window_key = ["doc_id", "stride", "window"]

    template_bands = template_shingles.select(
        "template", "stride", _explode_lsh_bands(F.col("wanted"), n_bands, config)
    )
    candidate_pairs = (
        windows.select(
            *window_key, _explode_lsh_bands(F.col("found.shingle"), n_bands, config)
        )
        .join(broadcast_if_small(template_bands), ["stride", "band"])
        .select(*window_key, "template")
        .distinct()
    )
    candidates = candidate_pairs.join(windows, window_key).join(
        broadcast_if_small(template_shingles.drop("stride")), "template"
    )
    verified = materialize(_verify_candidates(candidates, config))
    matches = _select_best_per_license(
        _suppress_overlapping_matches(verified, 2 * max(min_sizes) + config.width)
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id", F.coalesce("matches", F.array()).alias("matches")
    )


def _lookup_by_stride(values: Mapping[int, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("stride")
    ]


def _build_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Explode ``text`` into ``width``-word shingles, returning the ``key`` column, ``position`` and ``shingle``."""
    n_shingles = F.greatest(F.size("words") - width + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(
            F.slice("words", offset + 1, n_shingles).alias(f"word{offset}")
            for offset in range(width)
        )
    )
    return (
        texts.select(key, tokenize_words("text").alias("words"))
        .select(key, F.posexplode(ngrams).alias("position", "run"))
        .select(key, "position", F.concat_ws(" ", "run.*").alias("shingle"))
    )


def _prepare_templates(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]],
    config: LicenseScanConfig,
) -> DataFrame:
    """Return one row per template with its id (``template``), ``license``, shingle set (``wanted``) and ``stride``."""
    entries = [
        [license_id, text] for license_id, texts in templates.items() for text in texts
    ]
    df = spark.range(1).select(
        F.posexplode(F.lit(entries).cast("array<array<string>>")).alias(
            "template", "entry"
        )
    )
    df = df.select(
        "template", F.col("entry")[0].alias("license"), F.col("entry")[1].alias("text")
    )
    stride = F.pow(2, F.ceil(F.log2(F.count("*") * _WINDOW_LENGTH_FACTOR))).cast("int")
    return (
        df.join(_build_shingles(df, "template", config.width), "template", "left")
        .groupBy("template", "license")
        .agg(F.collect_set("shingle").alias("wanted"), stride.alias("stride"))
    )


def _build_windows(
    texts: DataFrame, template_shingles: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Collect the shingles that appear in a template into ``found``, per ``doc_id``, ``stride`` and ``window``."""
    vocabulary = template_shingles.select(
        "stride", F.explode("wanted").alias("shingle")
    ).distinct()
    last_window = integer_divide(F.col("position"), F.col("stride"))
    return (
        _build_shingles(texts, "doc_id", config.width)
        .join(broadcast_if_small(vocabulary), "shingle")
        .withColumn(
            "window",
            F.explode(F.sequence(F.greatest(last_window - 1, F.lit(0)), last_window)),
        )
        .groupBy("doc_id", "stride", "window")
        .agg(F.collect_list(F.struct("position", "shingle")).alias("found"))
    )


def _explode_lsh_bands(
    shingles: Column, n_bands: Column, config: LicenseScanConfig
) -> Column:
    """Generate one row per LSH ``band``, hashing the band number together with its MinHash values."""

    def compute_minhash(band_no: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                shingles,
                lambda shingle: F.xxhash64(band_no * config.band_rows + row, shingle),
            )
        )

    def hash_band(band_no: Column) -> Column:
        return F.xxhash64(
            band_no, *(compute_minhash(band_no, row) for row in range(config.band_rows))
        )

    return F.explode(F.transform(F.sequence(F.lit(1), n_bands), hash_band)).alias(
        "band"
    )


def _verify_candidates(candidates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Keep the candidates that meet the containment threshold, with the word span of their matching shingles."""
    containment = F.size(F.array_distinct("shared.shingle")) / F.size("wanted")
    return (
        candidates.withColumn(
            "shared",
            F.filter("found", lambda x: F.array_contains("wanted", x["shingle"])),
        )
        .select(
            "doc_id",
            "license",
            containment.alias("containment"),
            F.array_min("shared.position").alias("first_word"),
            (F.array_max("shared.position") + config.width - 1).alias("last_word"),
        )
        .filter(F.col("containment") >= config.min_containment)
    )


def _suppress_overlapping_matches(verified: DataFrame, max_span: int) -> DataFrame:
    """Drop matches that overlap a match with higher containment.

    No match exceeds ``max_span`` words, so the range join only compares nearby position buckets.
    """
    bucket = integer_divide(F.col("first_word"), max_span)
    nearby_buckets = F.sequence(
        bucket - 1, integer_divide(F.col("last_word"), max_span)
    )
    other_matches = verified.withColumn("section", F.explode(nearby_buckets))
    other_matches = other_matches.toDF(
        *(f"rival_{name}" for name in other_matches.columns)
    )
    join_conditions = [
        F.col("doc_id") == F.col("rival_doc_id"),
        bucket == F.col("rival_section"),
        F.col("rival_first_word") <= F.col("last_word"),
        F.col("first_word") <= F.col("rival_last_word"),
        F.col("rival_containment") > F.col("containment"),
    ]
    return verified.join(other_matches, join_conditions, "left_anti")


def _select_best_per_license(verified: DataFrame) -> DataFrame:
    match = F.struct("license", "containment", "first_word", "last_word").alias("match")
    sort_key = F.struct(
        -F.col("containment"), F.col("last_word") - F.col("first_word"), match
    )
    return (
        verified.groupBy("doc_id", "license")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("best"))["match"].alias("matches"))
    )
