"""The command-line entry lists every table job and runs one."""

from ratingscope.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    found = available_jobs()
    assert {"recommend_for_sessions", "evaluate_model_vs_popularity", "search_titles",
            "intake_submissions", "stream_submission_intake"} <= set(found)
    assert "clean" not in found
    assert main(["--list"]) == 0
    assert "popularity_summary" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark, sf001, workdir):
    assert main(["distinct_rated_items", sf001, "--out", workdir + "/items"]) == 0
    assert spark.read.parquet(workdir + "/items").count() > 0
