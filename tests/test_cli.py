from tidemark.__main__ import main
from tidemark.plans.catalog import JOBS


def test_cli_lists_and_runs_a_job(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "self_trade_alert" in capsys.readouterr().out
    out = str(tmp_path / "alerts")
    assert main(["run", "self_trade_alert", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["self_trade_alert"](spark, small_dir).count() > 0
