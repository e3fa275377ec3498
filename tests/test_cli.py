"""The command-line runner writes a job's result, or refuses an unknown job."""

import pytest

from ludorank.__main__ import find_job, main


def test_runner_writes_job_result(spark, data_root, scratch):
    out = f"{scratch}/eligible"
    main(["eligible_games", f"{data_root}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["game_id", "game_name", "review_count", "avg_rating"]
    assert written.where("review_count < 200").count() == 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
