import duckdb
import pytest

from roadpulse.llm import queries
from tests.llm.made_up import sort_rows


@pytest.mark.parametrize(
    "report",
    [queries.repeated_passages, queries.near_copy_groups, queries.top_inner_products],
)
def test_report_matches_reference_sql_on_sample_data(spark, sample_dir, report):
    actual_df = report(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        expected = connection.sql(queries.get_reference_sql(report))
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())
