import pytest

from tests.support import day, values, write_tables
from tickfolio import cli
from tickfolio.schemas import BAR_FIELDS, RAW_PRICES


def test_create_load_and_query_end_to_end(spark, tmp_path, capsys):
    for name in ("source", "landing", "senders"):
        (tmp_path / name).mkdir()
    source_dir = write_tables(
        tmp_path / "source",
        assets=[(1, "ACME", "Equities")],
        portfolio_holdings=[(7, 1, 100, 10, 4)],
    )
    (tmp_path / "prices.csv").write_text(
        f"{','.join(BAR_FIELDS)}\nacme,{day(1)},5,5,5,5,0"
    )
    (tmp_path / "landing" / "feed.csv").write_text(
        f"{','.join(RAW_PRICES.columns)}\n1,north,a,,ACME,{day(2)},6,6,6,6,0,"
    )
    for day_number in (3, 4):
        (tmp_path / "senders" / f"{day_number}.csv").write_text(
            f"{','.join(BAR_FIELDS)}\nACME,2026010{day_number},7,7,7,7,0"
        )
    store_dir = f"{tmp_path}/store"
    report_dir = f"{tmp_path}/report"

    cli.main(["create-tables", store_dir, "--source", source_dir])
    cli.main(["load-files", store_dir, f"{tmp_path}/prices.csv"])
    cli.main(["stream", store_dir, "prices", f"{tmp_path}/landing"])
    cli.main(
        [
            "load-new-files",
            store_dir,
            f"{tmp_path}/senders",
            "--date-format",
            "yyyyMMdd",
            "--files-per-batch",
            "1",
        ]
    )
    cli.main(["compact", store_dir])
    cli.main(
        [
            "query",
            store_dir,
            "portfolio_valuation",
            "--end",
            str(day(3)),
            "--output",
            report_dir,
        ]
    )

    assert capsys.readouterr().out.count("upserted=1") == 4
    assert values(spark.read.parquet(report_dir)) == [
        (7, day(1), 50),
        (7, day(2), 60),
        (7, day(3), 70),
    ]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.PLANS)
