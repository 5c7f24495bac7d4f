from sparkbasket.__main__ import main
from sparkbasket.jobs import catalogue


def test_catalogue_lists_callable_documented_jobs(capsys):
    jobs = catalogue()
    assert len(jobs) >= 70 and all(callable(f) and f.__doc__ for f in jobs.values())
    main(["list"])
    out = capsys.readouterr().out
    assert "purchase_report" in out and "stream_word_totals" in out


def test_cli_runs_a_job(spark, sf0001, capsys, tmp_path):
    main(["run", "purchase_count_total", "--data", sf0001, "--out", str(tmp_path / "out"), "--show", "1"])
    assert spark.read.parquet(str(tmp_path / "out")).collect()[0].n > 0
