import csv

import pytest

from stallbook import cli
from stallbook.plans import discover_jobs
from stallbook.sources.schemas import SOURCE_SCHEMAS
from tests.support import shops
from tests.support.rows import to_csv_text


@pytest.mark.parametrize(
    "command", [*discover_jobs(), *[tool.__name__ for tool in cli.TOOLS]]
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(cli.build_parser().format_help().split())


def test_end_to_end_from_csv_ingestion_to_sql_query(spark, tmp_path, capsys):
    landing_dir = tmp_path / "delivered files"
    warehouse_dir = str(tmp_path / "the warehouse")
    landing_dir.mkdir()
    for source in SOURCE_SCHEMAS:
        text = to_csv_text(source, shops.small()[f"raw_{source}"])
        (landing_dir / f"shop_{source}_dataset.csv").write_bytes(
            text.encode("utf-8-sig")
        )

    cli.main(["stream_bronze_load", str(landing_dir), "--warehouse-dir", warehouse_dir])
    cli.main(
        [
            "full_refresh",
            str(landing_dir),
            "--warehouse-dir",
            warehouse_dir,
            "--layers",
            "gold",
            "silver",
        ]
    )
    capsys.readouterr()
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT sum(total_revenue) AS total FROM gold_seller_metrics",
        ]
    )
    assert "|385.0|" in capsys.readouterr().out
    cli.main(["list_tables", warehouse_dir])
    assert "|silver.orders_enriched|7|" in capsys.readouterr().out.replace(" ", "")


def test_csv_output_preserves_review_comments(spark, small_shop, tmp_path):
    cli.main(
        [
            "silver_reviews_clean",
            small_shop,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    (output_path,) = (tmp_path / "out").glob("*.csv")
    with output_path.open(newline="") as file:
        assert [row["review_comment_message"] for row in csv.DictReader(file)] == [
            "ok",
            'two\n"lines"',
        ]
