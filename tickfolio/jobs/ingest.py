"""Ingestion jobs that load raw bars into the price table.

Every load cleans and validates bars, resolves tickers and upserts idempotently. Jobs that return a
``RunSummary`` also write rejected, skipped and flagged records to a folder under the store's ``runs``,
and log their counts even when they fail.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.functions.ratios import total
from tickfolio.functions.text import parse_date
from tickfolio.operators import cleaning
from tickfolio.operators.returns import DEFAULT_RULE, OutlierRule, price_outliers
from tickfolio.operators.skew import HotKeys
from tickfolio.operators.tickers import (
    resolve_asset_ids,
    to_price_rows,
    unmapped_tickers,
)
from tickfolio.schemas import MARKET_PRICES
from tickfolio.sources.csv_files import CsvSources, read_price_sources
from tickfolio.sources.database import PriceDatabase
from tickfolio.sources.payloads import get_failed_responses, read_price_payloads
from tickfolio.sources.store import Store
from tickfolio.sources.table import write_and_reload
from tickfolio.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Columns that define arrival order for each source type. Deduplication keeps the latest bar per key.
FEED_ORDER = ("line_id",)
FILE_ORDER = ("file_id", "record_no")
RESPONSE_ORDER = ("response_id", "bar_no")

# Fallback date formats that upstream sources are known to use.
RETRIED_FORMATS = ("MM/dd/yyyy", "yyyyMMdd")


@dataclass
class RunSummary:
    """Metrics for one load, and the ``folder`` containing its audit records.

    ``after_cleaning`` is counted before validation, and ``upserted`` before deduplication.
    ``written`` holds the price batch if the load got far enough to build it.
    """

    folder: str
    extracted: int = 0
    after_cleaning: int = 0
    invalid_bars: int = 0
    outliers_flagged: int = 0
    skipped_tickers: int = 0
    upserted: int = 0
    source_failures: int = 0
    written: DataFrame | None = field(default=None, repr=False, compare=False)


@contextmanager
def reported_run(folder: str) -> Iterator[RunSummary]:
    """Yield a ``RunSummary`` to populate, and log it whether the run succeeds or fails."""
    summary = RunSummary(folder)
    try:
        yield summary
    except Exception:
        logger.error("The load failed: %s", summary)
        raise
    logger.info("The load finished: %s", summary)


def run_bar_pipeline(
    raw: DataFrame,
    order_cols: Sequence[str],
    assets: DataFrame,
    upsert: Callable[[DataFrame], object],
    summary: RunSummary,
    rule: OutlierRule | None = DEFAULT_RULE,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> None:
    """Clean, validate, deduplicate and ``upsert`` raw bars, recording metrics in ``summary``.

    Outliers are flagged but still loaded; ``rule=None`` disables outlier detection. With
    ``strict``, unparseable values fail the run before any prices are written.
    """
    is_valid = cleaning.is_valid()
    stored_struct = F.struct(
        *(value.alias(name) for name, value in cleaning.stored_values().items())
    )
    validated_df = materialize(
        cleaning.screen_bars(raw, date_formats).select(
            *order_cols,
            "ticker",
            "date",
            "close",
            "reason",
            F.when(is_valid, stored_struct).alias("stored"),
            F.when(~is_valid, F.col("delivered")).alias("delivered"),
        )
    )
    summary.extracted, summary.after_cleaning, valid_count = validated_df.agg(
        F.count("*"), F.count_if(cleaning.is_cleaned()), F.count_if(is_valid)
    ).first()
    summary.invalid_bars = summary.after_cleaning - valid_count
    valid_df = validated_df.filter(is_valid)
    summary.written = to_price_rows(
        valid_df.select(*order_cols, "ticker", "date", "stored.*"), assets, order_cols
    )
    if not summary.extracted:
        logger.warning("No source gave any rows")
        return
    if strict:
        cleaning.require_readable(validated_df)

    def materialize_batch() -> None:
        summary.written = materialize(summary.written)

    def record_rejects() -> None:
        write_and_reload(
            cleaning.select_raw_fields(validated_df.filter(~is_valid).drop("stored")),
            f"{summary.folder}/rejected_bars",
        )

    def record_outliers() -> None:
        if rule is not None:
            scored_df = price_outliers(
                valid_df.select(*order_cols, "ticker", "date", "close"),
                tie_break=order_cols,
                rule=rule,
            )
            summary.outliers_flagged = write_and_reload(
                scored_df.filter("is_outlier"), f"{summary.folder}/outliers"
            ).count()

    def record_skipped_tickers() -> int:
        skipped_df = write_and_reload(
            unmapped_tickers(valid_df, assets), f"{summary.folder}/skipped_tickers"
        )
        summary.skipped_tickers, skipped_bar_count = skipped_df.agg(
            F.count("*"), total("skipped_bars")
        ).first()
        return skipped_bar_count

    steps = (materialize_batch, record_rejects, record_outliers, record_skipped_tickers)
    *_, skipped_bar_count = run_concurrently(raw.sparkSession, *steps)
    if skipped_bar_count == valid_count:
        logger.warning("There is nothing to load: no valid bar has a known ticker")
        return
    upsert(summary.written)
    summary.upserted = valid_count - skipped_bar_count


def _extract_files(sources: CsvSources, summary: RunSummary) -> DataFrame:
    extract = read_price_sources(sources)
    summary.source_failures = write_and_reload(
        extract.failures, f"{summary.folder}/failed_sources"
    ).count()
    return extract.bars


def ingest_prices(
    store: Store,
    sources: CsvSources,
    rule: OutlierRule = DEFAULT_RULE,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> RunSummary:
    """Run the daily CSV load. Unreadable files are recorded and skipped."""
    with reported_run(store.new_run_folder()) as summary:
        bars = _extract_files(sources, summary)
        price_table = store.table(MARKET_PRICES.name)
        run_bar_pipeline(
            bars,
            FILE_ORDER,
            store["assets"],
            price_table.upsert,
            summary,
            rule,
            strict,
            date_formats,
        )
    return summary


def ingest_prices_database(
    database: PriceDatabase,
    sources: CsvSources,
    run_folder: str,
    rule: OutlierRule = DEFAULT_RULE,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> RunSummary:
    """Load CSV files into a database's price table in one transaction, using that database's ticker lookup."""
    with reported_run(run_folder) as summary:
        database.create_tables()
        bars = _extract_files(sources, summary)
        assets = materialize(database.read_asset_lookup())
        run_bar_pipeline(
            bars,
            FILE_ORDER,
            assets,
            database.upsert_prices,
            summary,
            rule,
            strict,
            date_formats,
        )
    return summary


def ingest_feed_rows(
    store: Store, raw: DataFrame, rule: OutlierRule | None = DEFAULT_RULE
) -> RunSummary:
    """Load daily feed rows, keeping the valid row with the highest ``line_id`` per key."""
    with reported_run(store.new_run_folder()) as summary:
        run_bar_pipeline(
            raw,
            FEED_ORDER,
            store["assets"],
            store.table(MARKET_PRICES.name).upsert,
            summary,
            rule,
        )
    return summary


def ingest_price_payloads(
    store: Store, payloads: DataFrame, rule: OutlierRule | None = None
) -> RunSummary:
    """Load a provider's landed responses. Failed responses are recorded and skipped."""
    with reported_run(store.new_run_folder()) as summary:
        summary.source_failures = write_and_reload(
            get_failed_responses(payloads), f"{summary.folder}/failed_sources"
        ).count()
        price_table = store.table(MARKET_PRICES.name)
        run_bar_pipeline(
            read_price_payloads(payloads),
            RESPONSE_ORDER,
            store["assets"],
            price_table.upsert,
            summary,
            rule,
        )
    return summary


def build_price_batch(
    raw: DataFrame, assets: DataFrame, order_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Build the upsert batch from ``raw``: the latest valid bar per known asset and date."""
    return materialize(to_price_rows(cleaning.storable_bars(raw), assets, order_cols))


def upsert_prices(store: Store, raw: DataFrame) -> DataFrame:
    """Upsert feed rows into the price table without producing a run report.

    Returns the updated table with each row's ``outcome``: inserted, updated or kept.
    """
    return store.table(MARKET_PRICES.name).upsert(
        build_price_batch(raw, store["assets"])
    )


def upsert_prices_database(database: PriceDatabase, raw: DataFrame) -> None:
    """Upsert feed rows into a database's price table in one transaction, using that database's ticker lookup."""
    database.create_tables()
    database.upsert_prices(build_price_batch(raw, database.read_asset_lookup()))


def ingest_deliveries_strictly(store: Store, raw: DataFrame) -> DataFrame:
    """Load each ``source_file`` of feed rows atomically, and return one report row per file.

    A file with any unparseable row is rejected and none of its rows are written. Duplicates always
    resolve to the highest ``line_id``, so all accepted files can be upserted in a single write.
    """
    validated_df = materialize(
        cleaning.screen_bars(raw)
        .withColumns(cleaning.stored_values())
        .select(
            "source_file",
            "line_id",
            "reason",
            "ticker",
            "date",
            *cleaning.stored_values(),
        )
    )
    is_malformed = cleaning.is_unreadable()
    file_stats = materialize(
        validated_df.groupBy("source_file").agg(
            F.when(F.bool_or(is_malformed), "failed")
            .otherwise("loaded")
            .alias("status"),
            F.count("*").alias("extracted"),
            F.count_if(is_malformed).alias("bad_rows"),
            F.min(F.when(is_malformed, F.col("line_id"))).alias("first_bad_line"),
        )
    )
    assets = store["assets"]
    failed_files = file_stats.filter(F.col("status") == "failed")
    bars = validated_df.filter(cleaning.is_valid()).join(
        failed_files, "source_file", "left_anti"
    )
    store.table(MARKET_PRICES.name).upsert(
        materialize(to_price_rows(bars, assets, FEED_ORDER))
    )

    ticker_counts = (
        bars.groupBy("source_file", "ticker")
        .count()
        .join(assets, "ticker", "left_semi")
    )
    upsert_counts = ticker_counts.groupBy("source_file").agg(
        F.sum("count").alias("upserted")
    )
    return file_stats.join(upsert_counts, "source_file", "left").fillna({"upserted": 0})


def reload_rejected_bars(
    store: Store, raw: DataFrame, date_formats: Sequence[str] = RETRIED_FORMATS
) -> DataFrame:
    """Reload feed rows rejected for their date format, unless superseded by a later line with the same key.

    Returns each retried row's ``date``, ``outcome`` and the ``stored_close`` for its key after the load.
    Rows that still fail are written to a run folder with their raw values.
    """
    price_table = store.table(MARKET_PRICES.name)
    key_cols = ["ticker", "date"]
    rejected_df = cleaning.screen_bars(
        raw.filter(parse_date(F.col("date")).isNull()), date_formats
    )
    retried_df = materialize(
        rejected_df.withColumns(cleaning.stored_values()).drop("digits")
    )
    recovered_df = retried_df.filter(cleaning.is_valid())
    latest_lines = (
        cleaning.valid_bars(raw, date_formats)
        .groupBy(*key_cols)
        .agg(F.max("line_id").alias("last_line"))
        .join(recovered_df.select(*key_cols).distinct(), key_cols, "left_semi")
    )
    outcome = (
        F.when(F.col("date").isNull(), "unreadable_date")
        .when(~cleaning.is_valid(), "invalid")
        .when(F.col("asset_id").isNull(), "unmapped")
        .when(F.col("line_id") < F.col("last_line"), "superseded")
        .otherwise("loaded")
    )
    hot_keys = HotKeys.find(retried_df, "ticker")
    resolved_keys = materialize(resolve_asset_ids(latest_lines, store["assets"]))
    joined_df = hot_keys.join(
        retried_df, resolved_keys, "line_id", "left", also_on=["date"]
    )
    outcomes = materialize(joined_df.withColumn("outcome", outcome))

    has_key = F.col("outcome").isin("superseded", "loaded")
    failed_df = outcomes.filter(~has_key).select("line_id", "delivered.*", "outcome")
    write_and_reload(failed_df, f"{store.new_run_folder()}/rejected_bars")
    price_table.upsert(
        outcomes.filter(F.col("outcome") == "loaded").withColumnRenamed(
            "date", "price_date"
        )
    )

    stored_prices = price_table.read().select(
        "asset_id",
        F.col("price_date").alias("date"),
        F.col("close").alias("stored_close"),
    )
    closes = resolved_keys.join(stored_prices, ["asset_id", "date"]).select(
        *key_cols, "stored_close"
    )
    return hot_keys.join(outcomes, closes, "line_id", "left", also_on=["date"]).select(
        "line_id",
        "date",
        "outcome",
        F.when(has_key, F.col("stored_close")).alias("stored_close"),
    )
