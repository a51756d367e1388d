"""Streaming job that applies insert and delete requests to the stored tables."""

from pyspark.sql import DataFrame

from tickfolio.jobs.requests import (
    MAX_IDS_SCHEMA,
    apply_requests,
    get_max_ids,
    request_ledger,
    with_still_stored,
)
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable
from tickfolio.streaming.landing import LandingFolder


def apply_request_stream(
    landing: LandingFolder, store: Store, output: str
) -> DataFrame:
    """Apply the requests in the landing directory, which must arrive in ``request_id`` order.

    Requests can only reference IDs that predate the job's first run, so outcomes are independent of
    batch boundaries. Returns the ``outcome``, ``new_id`` and ``still_stored`` of all requests so far.
    """
    initial_max_ids_table = ParquetTable(
        landing.spark, f"{output}/highest_ids_at_start", MAX_IDS_SCHEMA
    )
    if not initial_max_ids_table.exists():
        initial_max_ids_table.replace(get_max_ids(store))
    initial_max_ids = dict(initial_max_ids_table.read().collect())
    landing.process_available(
        output,
        lambda batch_df, _tag: apply_requests(
            store, batch_df, nameable=initial_max_ids
        ),
    )
    outcomes = with_still_stored(store, request_ledger(store).read())
    return outcomes.select("request_id", "outcome", "new_id", "still_stored")
