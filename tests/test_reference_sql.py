"""Every query with reference SQL returns the same rows on Spark and on DuckDB."""

import pytest

from crestline import jobs, reference_sql
from tests.compare import assert_same_rows, duck

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duck(sf001)
    result = con.execute(reference_sql.compose(name))
    cols = [d[0] for d in result.description]
    assert cols == df.columns
    assert_same_rows(df.collect(), result.fetchall(), cols)
