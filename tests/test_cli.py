"""End-to-end CLI tests, from API responses to reports."""

import pytest

from tests.helpers import assert_matches_sql, parse_timestamp
from tests.odd_data import write_tables
from viewlake import cli
from viewlake.plans.definitions import load_sql
from viewlake.quality.tables import TABLE_FILES
from viewlake.sources.tables import Table
from viewlake.streaming.hourly import POLL_HEALTH


def test_workflow_then_reports_and_validation(spark, small_data_dir, tmp_path, capsys):
    data_args = ["--data", small_data_dir]
    now_args = ["--now", "2025-11-05T12:00:00Z"]
    bronze_args, silver_args, gold_args, to_args, output_args = (
        [f"--{name}", str(tmp_path / name)]
        for name in ("bronze", "silver", "gold", "to", "output")
    )
    cli.main(["adopt", *data_args, *bronze_args])
    cli.main(
        [
            "workflow",
            *data_args,
            "--archive",
            small_data_dir,
            *bronze_args,
            *silver_args,
            *gold_args,
            *now_args,
        ]
    )

    cli.main(["report", "audience", *gold_args, *now_args, *output_args])
    columns = [
        "visitor_key",
        "last_active_at",
        "recency_days",
        "frequency",
        "visitor_segment",
    ]
    audience_df = spark.read.parquet(output_args[1]).select(columns)
    assert_matches_sql(audience_df, load_sql("api_to_gold_workflow"), small_data_dir)

    for report in [*cli.MEDIA_REPORTS, *cli.AUDIENCE_REPORTS]:
        cli.main(["report", report, *gold_args])
        assert capsys.readouterr().out.count("\n|") > 1

    cli.main(
        [
            "validate",
            *silver_args,
            *gold_args,
            *to_args,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 30 + 33
    assert (
        Table(spark, to_args[1], TABLE_FILES)
        .read()
        .select("table_name")
        .distinct()
        .count()
        == 5
    )


def test_stream_and_query(spark, small_data_dir, tmp_path, capsys):
    path_args = ["--to", str(tmp_path), "--checkpoint", str(tmp_path / "checkpoint")]
    cli.main(["stream", "health", "--data", small_data_dir, *path_args])
    assert Table(spark, str(tmp_path), POLL_HEALTH).read().count() > 0
    cli.main(["query", "media_classification", "--data", small_data_dir])
    assert "Low Engagement" in capsys.readouterr().out


def test_live_polling_requires_api_token(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    path_args = ["--data", str(tmp_path), "--bronze", str(tmp_path)]
    with pytest.raises(SystemExit, match=cli.TOKEN_ENV_VAR):
        cli.main(["ingest", *path_args, "--api-url", "https://stats.invalid"])


def test_query_computes_recency_from_now_option(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"visitor_records": [{"last_active_at": "2030-01-01T00:00:00Z"}]}
    )
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "query",
            "top_visitors",
            "--data",
            data_dir,
            "--now",
            "2030-01-04",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).first().recency_days == 3


@pytest.mark.parametrize(
    ("command", "layers"),
    [("ingest", ["bronze"]), ("workflow", ["bronze", "silver", "gold"])],
)
def test_strict_mode_fails_only_for_unrecovered_accounts(
    spark, tmp_path, command, layers
):
    statuses = {(1, 1): 500, (1, 2): 200, (2, 1): 200, (2, 2): 500}
    pages = [
        (account_id, parse_timestamp(f"2025-11-0{day}"), 1, status, "[]")
        for (account_id, day), status in statuses.items()
    ]
    data_dir = write_tables(tmp_path, {"visitor_pages": pages})
    with pytest.raises(SystemExit, match="of 1 account"):
        cli.main(
            [
                command,
                "--data",
                data_dir,
                "--strict",
                *(f"--{layer}={tmp_path / layer}" for layer in layers),
            ]
        )
