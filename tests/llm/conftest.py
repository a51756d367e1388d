import pytest
from pyspark.sql import functions as F

from tests.llm.texts import CLASHING_COLUMNS
from tickfolio.llm.staging import BROADCAST_ROWS_SETTING
from tickfolio.workspace import session_settings


@pytest.fixture(scope="session")
def corpus(frame):
    """Build documents from ``(doc_id, text)`` pairs, with extra columns that collide with the operators' own."""

    def build(rows):
        documents = frame("doc_id bigint, text string", *rows).repartition(3)
        return documents.withColumns(
            {name: F.lit("extra") for name in CLASHING_COLUMNS}
        )

    return build


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small inputs exercise the large-table code paths."""
    with session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
