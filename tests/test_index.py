"""Citation lookups over cases with very many citations."""

import pytest

from docketflow.operators import index
from docketflow.operators.cases import cases_from_lines
from tests.golden import golden_cases, golden_lines

LOOKUPS = {
    "batch": lambda cases: index.lookup_batch(cases, cases.selectExpr("citations[0].id AS body"), "body"),
    "statistics": index.citation_stats,
}


@pytest.mark.parametrize("lookup", LOOKUPS.values(), ids=LOOKUPS)
def test_no_id_carries_the_citations_of_its_case(spark, lookup):
    plan = lookup(golden_cases(spark))._jdf.queryExecution().optimizedPlan().toString()
    # Plans list the last step first: the flag is set before the ids are listed.
    assert 0 < plan.index("Generate explode(array_distinct(") < plan.index("forall(citations")


def test_the_stored_index_moves_its_rows_once(spark):
    cases = cases_from_lines(golden_lines(spark))
    cases = spark.createDataFrame(cases.collect(), cases.schema)
    stored = index.sorted_index(cases, "feed_file")
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows = [tuple(row) for row in stored.collect()]
    columns = ["feed_file", "citation_id", "case_id", "first_line_no", "n_cases"]
    assert stored.columns == columns
    assert rows == sorted(tuple(row) for row in index.citation_index(cases, "feed_file").select(columns).collect())
    assert {row[-1] for row in rows} == {1, 2}
