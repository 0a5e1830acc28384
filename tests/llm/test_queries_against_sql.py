from collections import Counter

import duckdb
import pytest

from gatelag.llm import queries, queries_sql
from tests.llm.support import count_rows_by


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name))
        result = getattr(queries, name.lower())(spark, medium_dir)
        assert result.columns == expected.columns
        assert count_rows_by(result) == Counter(expected.fetchall())
