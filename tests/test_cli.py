"""Tests for the CLI, starting from an empty lake."""

import json

import pytest

from feedlake.cli import main
from feedlake.session import SESSION_CONFIG
from tests.feed import DAY, add_feed_info, add_pages, make_item, page


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """Unset config keys added by the CLI, since other tests share the Spark session."""
    unset_keys = SESSION_CONFIG.keys() - spark.conf.getAll.keys()
    yield
    for key in unset_keys:
        spark.conf.unset(key)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a subcommand on the test lake and parses the printed rows."""

    def run(*args):
        assert main([*args, "--lake", str(tmp_path)]) == 0
        rows = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in row.strip("|").split("|")] for row in rows[1:]
        ]

    return run


def test_cli_runs_full_pipeline_then_individual_stages(lake, command):
    add_feed_info(lake.feed_info)
    add_pages(lake.pages, page(1, make_item(1), make_item(2, title="Moon")))
    command("run", "first")
    assert command("report", "topics-by-month") == [
        ["2024", "2", "launch", "1"],
        ["2024", "2", "science", "1"],
    ]

    add_pages(
        lake.pages, page(2, make_item(1, updated=2, title="Mars"), run_id="run-b")
    )
    assert ["run-b", "articles", "1", "0", "0", "1", "0", "1"] in command("extract")
    command("silver", str(DAY))
    command("gold", "--incremental")
    command("load", "--prune")
    assert command("report", "topics-by-month") == [["2024", "2", "science", "2"]]
    assert command("sql", "SELECT title FROM fact_content ORDER BY 1") == [
        ["Mars"],
        ["Moon"],
    ]
    assert {row[-1] for row in command("audit")} == {"0"}


def test_missing_table_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["load", "--lake", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("feedlake: no table content_enriched")


def test_query_output_option_writes_full_result(spark, awkward_folder, tmp_path):
    assert (
        main(
            ["query", "topic_rule_hits", awkward_folder, "--output", f"{tmp_path}/hits"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/hits").count() == 25


def test_unreadable_rules_file_raises_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["gold", "--lake", str(tmp_path), "--rules", str(tmp_path / "absent.json")]
        )
    assert "absent.json" in capsys.readouterr().err
