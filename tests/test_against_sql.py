"""Compare every query that has reference SQL against DuckDB on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_duckdb, get_reference_sql
from wickline.catalog import QUERIES


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_result_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    input_dirs = (sample_dir, odd_dir, empty_dir)
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda input_dir: QUERIES[name](spark, input_dir).toArrow(), input_dirs
        )
        expected_results = [
            run_duckdb(input_dir, get_reference_sql(name)) for input_dir in input_dirs
        ]
    for input_dir, result, expected in zip(input_dirs, results, expected_results):
        assert result.column_names == expected.column_names
        assert len(expected) or input_dir == empty_dir
        assert_same_rows(result, expected)
