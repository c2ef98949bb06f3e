"""Jobs over the shared tables against the SQL that states their results."""

import duckdb
import pytest

from paddock.llm import quality_rules, url_filters


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("table, job, sql", [
    ("documents", quality_rules.document_quality_rules, quality_rules.BASE_RULES_SQL),
    ("pages", url_filters.page_verdicts, url_filters.PAGE_RULES_SQL)])
def test_results_equal_sql(spark, request, folder, table, job, sql):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = con.execute(sql)
    names = [c[0] for c in expected.description]
    assert sorted(map(tuple, job(spark, root).select(*names).collect()), key=repr) == sorted(expected.fetchall(), key=repr)
