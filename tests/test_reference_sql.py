"""Every report with reference SQL returns the same rows as that SQL."""

import pytest

from mostrador.operators.reference import reference_sql, reference_sql_names
from mostrador.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_folder

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder_name):
    folder = data_folder(folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(folder, reference_sql(name), df.columns)
    assert_same_rows(got, want)
