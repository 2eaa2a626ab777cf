"""Every table query against its DuckDB statement, on the small and the odd tables."""

import pytest

from tests.support import assert_same_rows, data_dir
from traywise import jobs
from traywise.oracles import ORACLE_SQL

TABLE_QUERIES = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), ORACLE_SQL[name], tables)
