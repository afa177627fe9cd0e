from datetime import UTC, date, datetime, timedelta

from riverledger import cli
from riverledger.plans.catalog import COMMANDS
from tests.comparing import assert_same_rows


def test_help_lists_all_commands():
    assert set(COMMANDS) <= set(cli.build_parser().format_help().split())


def test_as_of_defaults_to_current_time():
    as_of = (
        cli.build_parser()
        .parse_args(["weekly_update_run", "--data-dir", "anywhere"])
        .as_of
    )
    assert abs(as_of.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)


def test_passes_options_to_query_and_writes_result(
    spark, untidy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    time_args = ["--as-of", "2020-04-03T01:00+02:00", "--lag-days", "2"]
    cli.main(
        [
            "plan_runoff_requests",
            "--data-dir",
            untidy_dir,
            "--output",
            f"{tmp_path}/due",
            *time_args,
        ]
    )
    requests_df = spark.read.parquet(f"{tmp_path}/due").select("first_day", "last_day")
    assert_same_rows(requests_df, [(date(2020, 3, 29), date(2020, 3, 31))])


def test_parses_command_specific_paths_and_flags():
    arguments = ["sync_folders", "--source-dir", "a", "--target-dir", "b", "--dry-run"]
    options = vars(cli.build_parser().parse_args(arguments))
    assert (
        options.items()
        >= {
            "source_dir": "a",
            "target_dir": "b",
            "dry_run": True,
            "reread": False,
        }.items()
    )
