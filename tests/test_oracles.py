"""Every query with expected-result SQL returns exactly what DuckDB computes, on regular and odd tables."""

from __future__ import annotations

import pytest

from pageprofile import jobs
from pageprofile.oracles import ORACLE_SQL
from tests.helpers import duck, spark_rows, sql_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_expected_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, tables_dir)
    want = sql_rows(duck(tables_dir), ORACLE_SQL[name])
    assert spark_rows(got) == want
