"""Check that every job with an exact result matches its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from milekeeper.jobs import discover_jobs
from milekeeper.operators import ranks
from tests.support import (
    assert_declared_types,
    assert_same_rows,
    get_expected_rows,
    statements,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)

# Results are reported after each group, so a failure or an interrupt does not wait for all jobs.
JOBS_PER_GROUP = 12

# Jobs that choose an execution strategy based on input size.
SIZE_AWARE_JOBS = [
    "activity_outliers",
    "cascade_rekey",
    "drop_orphans",
    "extract_drift",
    "impute_median_cascade",
    "linked_accounts",
    "merge_activity",
    "rejected_rows",
    "resolve_key_chains",
    "rfm_segments",
    "segment_cube",
    "stream_orphan_release",
    "stream_tier_trend",
    "top_members_per_segment",
]


@pytest.fixture(scope="module")
def run(request):
    """Return a job runner that also runs the same test's upcoming cases concurrently.

    Jobs on tiny inputs spend most of their time waiting, so overlapping them is faster.
    """
    futures = {}

    def run_and_collect(name, session, data_dir):
        result_df = JOBS[name](session, data_dir)
        rows = result_df.collect()
        assert not FORBIDDEN_PLAN_OPERATORS.findall(
            result_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_declared_types(name, result_df.dtypes)
        return result_df.columns, rows

    def get_result(test_item, session, data_dir):
        if test_item.name not in futures:
            remaining_items = request.session.items[
                request.session.items.index(test_item) :
            ]
            cases = [
                item for item in remaining_items if item.function is test_item.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case in cases[:JOBS_PER_GROUP]:
                    name = case.callspec.params["name"]
                    futures[case.name] = pool.submit(
                        run_and_collect, name, session, data_dir
                    )
        return futures[test_item.name].result()

    return get_result


def assert_matches_sql(result, data_dir, name):
    columns, rows = result
    expected = get_expected_rows(data_dir, name)
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(request, run, spark, sample, name):
    assert_matches_sql(run(request.node, spark, sample), sample, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(request, run, spark, awkward, name):
    assert_matches_sql(run(request.node, spark, awkward), awkward, name)


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_matches_sql_with_large_data_strategies(
    request, run, unbroadcast, awkward, monkeypatch, name
):
    monkeypatch.setattr(ranks, "VALUES_PER_TASK", 10)
    assert_matches_sql(run(request.node, unbroadcast, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", ["cleaning_audit", "validate_csv_files", "stream_late_activity"]
)
def test_matches_sql_when_repartitioned_before_parsing(
    request, run, spark, large_sample, name
):
    assert_matches_sql(run(request.node, spark, large_sample), large_sample, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(request, run, spark, empty, name):
    assert_matches_sql(run(request.node, spark, empty), empty, name)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_on_empty_tables(
    request, run, spark, empty, name
):
    _, rows = run(request.node, spark, empty)
    assert rows == []
