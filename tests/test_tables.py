import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import day, values
from tickfolio import workspace
from tickfolio.sources import filesystem
from tickfolio.sources.partitioning import MonthPartitioner
from tickfolio.sources.store import Store
from tickfolio.sources.table import ConcurrentWriteError, ParquetTable
from tickfolio.workspace import session_settings

SCHEMA = "id int, date date, amount int"
JANUARY = day(1)
FEBRUARY = day(32)
MARCH = day(60)


@pytest.fixture
def table(spark, frame, tmp_path):
    initial_df = frame(SCHEMA, (1, JANUARY, 1), (2, JANUARY, 2), (1, FEBRUARY, 3))
    return ParquetTable(
        spark,
        f"{tmp_path}/a [table]",
        StructType.fromDDL(SCHEMA),
        ["id", "date"],
        MonthPartitioner("date"),
        initial_df,
    )


def test_upsert_rewrites_only_affected_partitions(table, frame, tmp_path):
    batch_df = frame(SCHEMA, (2, JANUARY, None), (3, MARCH, 4))
    for _ in range(2):
        table.upsert(batch_df)
        assert values(table.read()) == [
            (1, JANUARY, 1),
            (1, FEBRUARY, 3),
            (2, JANUARY, None),
            (3, MARCH, 4),
        ]
    assert {folder.name for folder in tmp_path.glob("*/*/part=*")} == {
        "part=202601",
        "part=202603",
    }
    assert values(table.read([202602, 202603]), "amount") == [3, 4]
    assert [folder.split("/")[-2] for folder in table.superseded_folders()] == [
        "00000001-parts"
    ] * 2


def test_append_upsert_and_replace_apply_in_sequence(table, frame):
    table.append(frame(SCHEMA, (5, JANUARY, 5), (5, MARCH, 6)), "first")
    table.upsert(frame(SCHEMA, (5, JANUARY, 7)))
    snapshot_df = table.read()
    table.replace(frame(SCHEMA))
    assert values(snapshot_df, "amount") == [1, 2, 3, 6, 7]
    assert table.read().count() == 0
    assert table.has_write("first") and not table.has_write("second")


def test_upsert_skips_empty_batch_and_rejects_null_key(table, frame, tmp_path):
    table.upsert(frame(SCHEMA))
    with pytest.raises(ValueError, match="null"):
        table.upsert(frame(SCHEMA, (1, JANUARY, 9), (1, None, 9)))
    assert not list(tmp_path.iterdir())


def test_interrupted_write_is_not_visible_and_can_be_retried(table, frame, monkeypatch):
    initial_rows = values(table.read())
    batch_df = frame(SCHEMA, (1, JANUARY, 9))
    with pytest.raises(PySparkException):
        table.replace(
            batch_df.withColumn("amount", F.raise_error(F.lit("lost a task")))
        )

    def simulate_crash(*_):
        raise OSError("lost the application")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "create_marker", simulate_crash)
        table.upsert(batch_df)
    assert values(table.read()) == initial_rows
    table.upsert(batch_df)
    assert values(table.read(), "amount") == [2, 3, 9]


def test_upsert_returns_outcome_for_each_row(table, frame):
    merged_df = table.upsert(frame(SCHEMA, (2, JANUARY, 2), (3, MARCH, 4)))
    assert values(merged_df, "amount", "outcome") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
        (4, "inserted"),
    ]


@pytest.mark.parametrize("rival_starts_later", [False, True])
def test_conflicting_upsert_raises_concurrent_write_error(
    table, frame, monkeypatch, rival_starts_later
):
    original_claim = filesystem.claim

    def claim_with_concurrent_upsert(*args):
        monkeypatch.undo()
        claimed = rival_starts_later and original_claim(*args)
        table.upsert(frame(SCHEMA, (8, JANUARY, 8)))
        return claimed

    monkeypatch.setattr(filesystem, "claim", claim_with_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(frame(SCHEMA, (9, JANUARY, 9)))
    assert values(table.read(), "amount") == [1, 2, 3, 8]
    table.upsert(frame(SCHEMA, (9, JANUARY, 9)))
    table.compact()
    assert (values(table.read(), "amount"), table.partial_writes()) == (
        [1, 2, 3, 8, 9],
        0,
    )


def test_sandbox_writes_do_not_modify_source_store(spark, awkward_dir):
    source = Store(spark, awkward_dir)
    sandbox = source.sandbox()
    sandbox.table("assets").replace(sandbox["assets"].filter("asset_id = 1"))
    sandbox.register_views()
    assert values(spark.sql("SELECT ticker FROM assets")) == ["HOT"]
    assert source["assets"].count() > 1


def test_missing_table_raises_key_error(spark, tmp_path):
    with pytest.raises(KeyError, match="no table assets"):
        Store(spark, tmp_path)["assets"]


def test_work_path_uses_session_setting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "WORK_FOLDER_SETTING", "spark.tickfolio.testFolder")
    with session_settings(spark, {"spark.tickfolio.testFolder": str(tmp_path)}):
        assert workspace.new_work_path(spark, "trial").startswith(f"{tmp_path}/")


def test_work_root_does_not_fall_back_to_local_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "WORK_FOLDER_SETTING", "spark.tickfolio.testFolder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_work_root(spark)
