"""Check that every query with a reference SQL statement returns exactly the same result as that statement."""

from __future__ import annotations

from itertools import product

import pytest

from comeback.queries import get_query_catalogue
from comeback.queries.specifications import load_specifications
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_same_table, computed_ahead, run_reference_sql


@pytest.fixture(scope="module")
def folders(data_root, data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir,
        "awkward": write_edge_case_tables(
            data_root, tmp_path_factory.mktemp("awkward")
        ),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    def run_query(query_name: str, dataset_name: str):
        return get_query_catalogue()[query_name](spark, folders[dataset_name]).toArrow()

    with computed_ahead(
        run_query, product(load_specifications(), folders)
    ) as get_cached_result:
        yield get_cached_result


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", load_specifications())
def test_query_matches_reference_sql(result, folders, name, tables):
    assert_same_table(result(name, tables), run_reference_sql(name, folders[tables]))
