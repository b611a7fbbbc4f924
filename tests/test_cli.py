"""The command-line runner lists the jobs and writes a job's result."""

from spells.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"heat_waves", "cold_waves", "all_spells", "stream_waves", "file_manifest"} <= listed
    assert listed == set(jobs())


def test_runs_a_job(spark, data_root, scratch):
    main(["all_spells", f"{data_root}/sf0.001", f"{scratch}/out"])
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns[:2] == ["station", "kind"] and out.count() > 0
