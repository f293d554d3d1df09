"""Check that each query with reference SQL returns exactly the same rows on four datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import STATEMENTS, assert_matches_sql
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield a future for each selected comparison, keyed by query name and dataset.

    Comparisons run concurrently because each spends most of its time waiting on Spark planning.
    """
    dataset_dirs = {
        "sample": os.path.join(data_root, "sf0.001"),
        "odd": os.path.join(data_root, "odd"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    tests = (item for item in request.session.items if item.module is request.module)
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(
                assert_matches_sql, spark, name, dataset_dirs[dataset]
            )
            for name, dataset in selected_cases
            if os.path.isdir(dataset_dirs[dataset])
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    if tables == "odd" and (name, tables) not in comparisons:
        pytest.skip("The test data has no folder named odd.")
    comparisons[name, tables].result()
