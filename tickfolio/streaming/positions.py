"""Effective-dated (SCD Type 2) position history, maintained from a stream of holding changes."""

from pyspark.sql import DataFrame

from tickfolio.operators.positions import (
    POSITION_KEY,
    effective_changes,
    position_periods,
)
from tickfolio.schemas import AMOUNT_TYPE, DATE_TYPE, ID_TYPE, columns
from tickfolio.sources.group_log import VersionedGroupTable
from tickfolio.streaming.landing import LandingFolder
from tickfolio.workspace import materialize

POSITION_HISTORY_SCHEMA = columns(
    portfolio_id=ID_TYPE,
    asset_id=ID_TYPE,
    valid_from=DATE_TYPE,
    valid_to=DATE_TYPE,
    quantity=AMOUNT_TYPE,
    change_id=ID_TYPE,
)


def maintain_position_history(landing: LandingFolder, output: str) -> DataFrame:
    """Merge each batch of changes into a table of ``position_periods``, and return it.

    Each period stores the ``change_id`` that produced it, so changes may be late, duplicated or out of order.
    A batch rewrites periods only for the positions that it changes.
    """
    history_table = VersionedGroupTable(
        landing.spark,
        f"{output}/position_history",
        POSITION_HISTORY_SCHEMA,
        POSITION_KEY,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not history_table.has_write(tag):
            incoming_df = materialize(effective_changes(batch_df))
            existing_df = (
                history_table.read(incoming_df)
                .withColumnRenamed("valid_from", "effective_date")
                .drop("valid_to")
            )
            history_table.replace_groups(
                position_periods(incoming_df.unionByName(existing_df)), tag
            )

    landing.process_available(output, process_batch)
    return history_table.read()
