"""The command-line interface."""

import pandas as pd
import pytest

from skytally import cli
from skytally.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(tiny_dir, tmp_path):
    options = (
        "--start 2016-10-01 --end 2016-11-01 --min-yield 5 --min-load 0.1 --format csv"
    )
    path_args = ["--source-dir", tiny_dir, "--output", str(tmp_path / "report")]
    assert cli.main(["route_performance", *path_args, *options.split()]) == 0
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    assert pd.read_csv(csv_path)[["route", "performance"]].values.tolist() == [
        ["AAA - BBB", "Healthy"]
    ]


def test_failed_check_prints_error_and_returns_nonzero_exit_code(warehouse_dir, capsys):
    assert cli.main(["served_aircraft_revenue", "--warehouse-dir", warehouse_dir]) == 1
    assert "nothing was loaded" in capsys.readouterr().err
    assert cli.main(["flight_outcomes", "--source-dir", warehouse_dir]) == 1
    assert "flights_raw.parquet does not exist" in capsys.readouterr().err
