"""Validate the sample corpus reports against reference SQL or held-out labels."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_dir, collect_tuples
from tillhouse.llm import queries
from tillhouse.plain_sql import load_statement
from tillhouse.session import run_in_parallel

REPORTS = (
    queries.document_languages,
    queries.benchmark_overlap,
    queries.document_shards,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.document_quality,
    queries.personal_data_findings,
    queries.near_duplicates,
    queries.packed_pieces,
)


@pytest.fixture(scope="module")
def corpus():
    return get_sample_dir("sf0.01")


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "exact_duplicates", "near_duplicates"]
)
def test_report_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    actual_df = getattr(queries, name)(spark, corpus)
    assert actual_df.dtypes == spark.createDataFrame(expected).dtypes
    assert_rows_equal(actual_df, collect_tuples(expected))


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, corpus, query, table, is_right):
    labels_df = queries.read_table(spark, corpus, table)
    held_out_df = query(spark, corpus).filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= 0.97


def test_shards_contain_each_document_exactly_once(spark, corpus):
    shards = queries.document_shards(spark, corpus).toArrow().to_pydict()
    assert sorted(shards["doc_id"]) == list(range(1000))
    assert sorted(zip(shards["shard"], shards["slot"])) == [
        divmod(i, 25) for i in range(1000)
    ]


@pytest.mark.parametrize(
    "query", [queries.secret_findings, queries.personal_data_findings]
)
def test_counts_match_reported_spans(spark, corpus, query):
    report = query(spark, corpus).collect()
    assert 0 < sum(bool(row.spans) for row in report) < 0.1 * len(report)
    for row in report:
        span_types = [span.split(":")[0] for span in row.spans.split(",")]
        counts = {
            name[2:]: count for name, count in row.asDict().items() if name[:2] == "n_"
        }
        assert counts == {
            span_type: span_types.count(span_type) for span_type in counts
        }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_reports_cover_all_documents_in_edge_case_or_empty_corpus(
    spark, tmp_path, rows
):
    corpus_df = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"lang": lit("en"), "quality": col("doc_id") % 2, "item_id": col("doc_id")}
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        corpus_df.filter("doc_id IS DISTINCT FROM 906").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def count_reported_ids(query):
        report_df = query(spark.newSession(), str(tmp_path))
        report_df = (
            report_df.filter("start = 0")
            if query is queries.packed_pieces
            else report_df
        )
        return Counter(row.doc_id for row in report_df.collect())

    for id_counts in run_in_parallel(spark, count_reported_ids, REPORTS).values():
        assert id_counts == Counter(doc_id for doc_id, _ in rows)
