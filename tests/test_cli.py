"""The command line runs a report, a catch-up and a monthly run."""

import json

from tripmart.__main__ import main
from tripmart.session import new_run_dir
from tests.conftest import data_dir


def test_report_and_monthly_run(spark, tmp_path, capsys):
    root = data_dir("sf0.001")
    out = str(tmp_path / "trend")
    assert main(["report", "monthly_trend", "--tables", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
    assert main(["report", "no_such_report", "--tables", root]) == 2
    wh = new_run_dir(spark, "t-cli")
    assert main(["catch-up", "--tables", root, "--warehouse", wh, "--months", "2023-01"]) == 0
    capsys.readouterr()
    code = main(["run-month", "--tables", root, "--warehouse", wh, "--month", "2023-02"])
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert result["year_month"] == "2023-02" and result["bronze_rows"] > 0
    assert bool(result["failed_checks"]) == (not result["gate_passed"] or bool(result["constraint_failures"]))
    assert main(["checks", "--warehouse", wh]) == 0
    shown = capsys.readouterr().out
    assert "median_between" in shown and "relationships" in shown
    assert code == (0 if result["gate_passed"] and not result["constraint_failures"] else 1)
