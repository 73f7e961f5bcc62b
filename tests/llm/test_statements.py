import pytest

from eventlake.llm import queries, statements
from tests.support import assert_same_rows, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "urls", "contamination"],
)
def test_query_matches_reference_sql(spark, shop, query, statement):
    assert_same_rows(query(spark, shop), sql(shop, statement))
