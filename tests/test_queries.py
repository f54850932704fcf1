"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from deedlake import plain_sql
from tests.awkward_data import write_awkward_extracts, write_extracts
from tests.support import assert_same_rows, data_dir, run_duckdb

_PACKAGES = (
    "incremental layers market models plans properties quality streaming".split()
)
_MODULES = [
    importlib.import_module(f"deedlake.{package}.queries") for package in _PACKAGES
]
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] == "DataFrame"
}
STATEMENTS = plain_sql.load_statements()

# Low thresholds let a thousand rows exercise code paths normally used only for very large inputs.
LOW_LIMITS = {
    "deedlake.operators.quantiles.MAX_VALUES_PER_GROUP": 8,
    "deedlake.operators.sequences.MAX_ROWS_PER_WINDOW": 50,
    "deedlake.operators.clipping.MAX_VALUES_IN_ARRAY": 20,
    "deedlake.operators.tiles.POINTS_PER_TILE": 3,
    "deedlake.properties.comparables.VISITS_PER_SHARE": 5,
    "deedlake.sources.lake.MAX_TASKS_WITHOUT_REBALANCE": 0,
    "deedlake.sources.landing.MAX_RECORDS_PER_PART": 25,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data(request):
    return request.param


@pytest.fixture(scope="module")
def folder(spark, data, tmp_path_factory):
    if data == "sample":
        return data_dir("sf0.01")
    path = tmp_path_factory.mktemp(data)
    (write_awkward_extracts if data == "awkward" else write_extracts)(path)
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, data, folder):
    """Run the selected queries concurrently, since planning dominates runtime on small data."""

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if getattr(item, "function", None) is test_query
        and item.callspec.params["data"] == data
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if data == "awkward":
            for limit, value in LOW_LIMITS.items():
                patch.setattr(limit, value)
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, data, folder, name):
    actual = results[name].result()
    if name == "bronze_column_profile" and data == "empty":
        assert actual["distinct_count"].to_pylist() == [0] * 14
    elif name in STATEMENTS:
        assert_same_rows(actual, run_duckdb(folder, STATEMENTS[name]))
    else:
        assert bool(actual.num_rows) == (data != "empty" or name == "layer_setup")


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)
