"""Physical plans: filters reach the scan, no Python evaluation, no unpartitioned window over
ratings."""

import pytest

from ratingscope.plans import jobs

TABLE_JOBS = ["load_rating_table", "ratings_after_cutoff", "dataset_counts", "title_listing",
              "search_titles", "intake_submissions", "temporal_split", "split_sizes",
              "popularity_summary", "least_popular_items", "flatten_rating_blocks",
              "dump_file_counts", "match_provider", "uncached_labels", "latest_form_ratings"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", TABLE_JOBS + ["most_popular_items", "allocate_user_ids",
                                               "rejected_submissions", "validate_submissions"])
def test_no_pairs_without_a_key(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_ratings_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.ratings_after_cutoff(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(rating), IsNotNull(rated_on)" in plan
    assert "GreaterThan" in plan.split("PushedFilters")[1].split("]")[0]
    plan = _plan(jobs.distinct_rated_items(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"user_id", "item_id", "rating", "rated_on"}


def test_each_side_of_the_split_is_a_pushed_date_filter(spark, sf001):
    for side, comparison in zip(jobs.sides(spark, sf001), ("LessThan", "GreaterThan")):
        assert f"{comparison}" in _plan(side).split("PushedFilters")[1].split("]")[0]


def _unpartitioned_windows(plan: str) -> list[list[str]]:
    """For each window with no partition key, the lines of its subtree."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        at = line.find("Window [")
        if at < 0:
            continue
        # A partitioned window prints three bracket groups: exprs, partition keys, order keys.
        body = line[at:]
        depth, groups = 0, 0
        for ch in body:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        if groups >= 3:
            continue
        subtree = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :|+-")) <= at:
                break
            subtree.append(nxt)
        found.append(subtree)
    return found


@pytest.mark.parametrize("name", TABLE_JOBS + ["most_popular_items", "allocate_user_ids"])
def test_global_windows_only_over_bounded_inputs(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for subtree in _unpartitioned_windows(plan):
        head = "\n".join(subtree[:4])
        # Either the per-partition counts of a distributed ranking or a top-n.
        assert ("HashAggregate(keys=[_rk_part" in head or "TakeOrderedAndProject" in head), head
