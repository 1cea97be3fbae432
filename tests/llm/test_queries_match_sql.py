import duckdb
import pytest

from tenderline.llm import plain_sql, queries
from tests.support import assert_tables_equal, fetch_arrow

STATEMENTS = {
    queries.deduplicated_lines: plain_sql.DEDUPLICATED_LINES,
    queries.near_duplicates: plain_sql.NEAR_DUPLICATES,
    queries.infilling_digests: plain_sql.INFILLING_DIGESTS,
    queries.top_collocations: plain_sql.TOP_COLLOCATIONS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    input_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(input_dir / "documents.parquet")).create_view(
        "documents"
    )
    assert_tables_equal(
        query(spark, str(input_dir)).toArrow(),
        fetch_arrow(connection, STATEMENTS[query]),
    )
