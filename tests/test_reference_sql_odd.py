"""The same Spark-versus-DuckDB comparison on the small tables full of NULLs, repeated rows
and repeated keys."""

import os

import pytest

from crestline import jobs, reference_sql
from tests.compare import assert_same_rows, duck

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, root)
    result = duck(root).execute(reference_sql.compose(name))
    cols = [d[0] for d in result.description]
    assert cols == df.columns
    assert_same_rows(df.collect(), result.fetchall(), cols)
