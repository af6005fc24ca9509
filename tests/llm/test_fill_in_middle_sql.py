"""Tests comparing the fill-in-the-middle report with its reference SQL."""

import duckdb

from callfloor.llm.fill_in_middle_sql import INFILLED_DOCUMENTS_SQL
from callfloor.llm.queries import infilled_documents
from tests.support import assert_same_rows, data_dir, write_tables


def assert_matches_sql(spark, tables_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        infilled_documents(spark, tables_dir).toArrow(),
        connection,
        INFILLED_DOCUMENTS_SQL,
    )


def test_matches_sql_on_sample_documents(spark):
    assert_matches_sql(spark, data_dir("sf0.01"))


def test_matches_sql_on_edge_cases_across_random_draws(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        " a  b\r\n😀\u00a0c\v ",
        "a <M> b",
        "<P < S> >",
        "ỡ " * 5000,
    ]
    rows = [*enumerate(texts * 12), (None, "no id at all"), (3, "one")]
    assert_matches_sql(spark, write_tables(spark, tmp_path, {"documents": rows}))
