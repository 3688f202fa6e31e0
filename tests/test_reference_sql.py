"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from carelake import jobs
from carelake.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    got = getattr(jobs, name)(spark, root)
    expected = duck(root, reference_sql(name))
    assert_same_rows(got.collect(), expected)
