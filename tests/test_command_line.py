import pyarrow.parquet as pq
import pytest

from wickline import __main__ as command_line
from wickline.catalog import QUERIES


@pytest.fixture
def run(spark, monkeypatch, caplog):
    """Return a CLI runner that uses the test Spark session. The log level is restored on teardown."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    caplog.set_level("INFO", "wickline")
    return lambda *args: command_line.main(list(map(str, args)))


def test_lists_every_query_with_description(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_accepts_parameters_and_saves_result(run, odd_dir, tmp_path):
    run(
        "run",
        "price_history",
        'coin_ids=["twin", "single"]',
        "--data",
        odd_dir,
        "--save",
        tmp_path / "result",
    )
    assert sorted(pq.read_table(tmp_path / "result")["coin_id"].to_pylist()) == [
        "single",
        "twin",
    ]


@pytest.mark.parametrize(
    ("query", "parameter", "column"),
    [
        ("moving_averages", "spans=[3]", "ma_3day"),
        ("week_over_week", "rows_back=14", "price_14days_ago"),
        ("event_window", "days=5", "price_5d_after"),
    ],
)
def test_analysis_window_sizes_are_configurable(
    run, odd_dir, capsys, query, parameter, column
):
    run("run", query, parameter, "--data", odd_dir)
    assert column in capsys.readouterr().out


def test_rejects_unknown_parameter(run, odd_dir, capsys):
    with pytest.raises(SystemExit):
        run("run", "event_window", "coin=twin", "--data", odd_dir)
    assert "it takes: benchmark" in capsys.readouterr().err


def test_job_logs_row_counts_and_output_is_queryable_with_sql(
    run, odd_dir, output_dir, capsys, caplog
):
    run("run", "upsert_coins", "--data", odd_dir, "--output", output_dir)
    assert "rows to quarantined_coin_records" in caplog.text
    run(
        "sql",
        "SELECT DISTINCT reason FROM quarantined_coin_records",
        "--data",
        output_dir,
    )
    assert "symbol_too_long" in capsys.readouterr().out
