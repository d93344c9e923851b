"""End-to-end CLI tests, from publishing quote responses to querying the dashboard."""

import json
from pathlib import Path

import pytest

from tapeline.cli import main
from tapeline.plans import get_all_jobs
from tests.rows import quote, make_response, values, write_tables


@pytest.fixture
def run(shared_spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data(tmp_path):
    responses = [
        make_response(quote(10), 1),
        make_response(quote(20), 2),
        make_response(quote(1), symbol="B"),
        make_response(None),
    ]
    watchlists = [{"watchlist_id": 1, "symbol": "A", "interval_seconds": 60}]
    return write_tables(
        tmp_path / "data", quote_responses=responses, watchlists=watchlists
    )


def test_jobs_command_lists_every_job_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("jobs").splitlines())
    assert descriptions.keys() == get_all_jobs().keys()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"- `{name}`: " not in readme] == []


def test_run_command_prints_or_saves_result(spark, run, data, tmp_path):
    assert "current_price" in run("run", "quotes_normalized", "--data", data)
    run("run", "quotes_normalized", "--data", data, "--save", tmp_path / "saved")
    assert values(spark.read.parquet(str(tmp_path / "saved")), "current_price") == [
        1,
        10,
        20,
    ]


@pytest.mark.parametrize(
    "words, complaint",
    [
        (["nothing"], "there is no job"),
        (["ticks_decoded", "--output", "x"], "keeps no tables"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, data, words, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("run", *words, "--data", data)


def test_published_quotes_reach_the_dashboard(run, data, tmp_path):
    service_args = ("--folder", tmp_path / "service")
    outcomes = [
        json.loads(run("publish", *service_args, "--data", data, "--once"))
        for _ in range(2)
    ]
    assert outcomes == [{"ok": 2, "unreadable": 1, "unwatched": 1}, {}]

    run("summary", *service_args, "--once")
    stdout = run("live", *service_args, "--once", "--start", "earliest", "--console")
    assert "moving_averages, batch 0" in stdout

    latest_rows = json.loads(run("dashboard", *service_args, "--json"))["data"]
    assert [(row["symbol"], row["avg_price"]) for row in latest_rows] == [
        ("A", 15.0)
    ] * 3
    assert run("dashboard", *service_args, "--all-revisions").count("15.0") == 3
