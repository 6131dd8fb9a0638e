"""Compare each exact-result query with its reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.registry import QUERIES
from shelfspark.statements import has_statement, render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query
from tests.support.plans import get_physical_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, odd_dir, empty_dir):
    """Yield a future per selected case, run concurrently as each uses only one core at this scale."""
    data_dirs = {
        "realistic": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def run_case(name: str, dataset: str):
        result = QUERIES[name](spark, data_dirs[dataset])
        return (
            get_physical_plan(result),
            result.toArrow(),
            run_duckdb_query(render_statement(name), data_dirs[dataset]),
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(outcomes, name, tables):
    plan, actual, expected = outcomes.pop((name, tables)).result()
    assert_same_rows(actual, expected)
    assert tables != "odd" or expected.num_rows > 0
    assert "Physical Plan" in plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
