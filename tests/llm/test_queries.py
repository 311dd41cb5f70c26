"""Tests for behaviour shared by all corpus queries and per-text operators."""

import inspect

import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    prose,
    write_tables,
)
from tests.test_queries_against_sql import UNSCALABLE_OPERATORS
from yearling.llm import queries
from yearling.llm.frames import annotate_texts, sample

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(40, n % 20) + " grubnik" * (n % 2) for n in range(60)),
]


def tables(relabel=lambda doc_id, n_folds, label: label) -> dict[str, list[tuple]]:
    return {
        "documents": [
            (n, text, relabel(n, 4, (None, "aa", "bb")[n % 3]), None, None)
            for n, text in enumerate(TEXTS)
        ],
        "labels": [
            (n, *[relabel(n, 3, n % 2 if n % 7 else None)] * 2)
            for n in range(len(TEXTS))
        ],
        "benchmark": [(0, None), (None, TEXTS[-1])],
        "embeddings": [
            (n, [1.0, n] if n % 5 else None, n % 3 or None) for n in range(len(TEXTS))
        ],
    }


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_result_per_edge_case_row(spark, tmp_path, plans_run, name):
    result_df = QUERIES[name](spark, write_tables(tmp_path, tables()))
    rows = collect_rows(result_df.drop("min_edits"))
    assert sorted(row[0] for row in rows) == list(range(len(TEXTS)))
    assert all(value is not None for row in rows for value in row)
    assert not UNSCALABLE_OPERATORS.search("".join(plans_run))


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "document_languages"]
)
def test_held_out_labels_do_not_leak_into_results(spark, tmp_path, name):
    def corrupt_label(doc_id: int, n_folds: int, label):
        held_out_fold, wrong_label = {3: (1, 1), 4: (2, "zz")}[n_folds]
        return wrong_label if assign_fold(doc_id, n_folds) == held_out_fold else label

    expected = collect_rows(
        QUERIES[name](spark, write_tables(tmp_path / "true", tables()))
    )
    assert_rows(
        QUERIES[name](spark, write_tables(tmp_path / "spoilt", tables(corrupt_label))),
        expected,
    )


def test_accepts_different_numeric_types_and_extra_columns(spark, tmp_path):
    docs_df = spark.sql(
        "SELECT 3 doc_id, 'ka lo' text, 'aa' lang, '' source, 5 n_chars, '' score"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.sql("SELECT 3 doc_id, 1L quality, 0D toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.quality_scores(spark, str(tmp_path)).first().predicted == 1
    assert queries.toxicity_scores(spark, str(tmp_path)).first().predicted == 0


def test_annotate_texts_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    docs_df = docs_df.selectExpr("*", "'old' AS Size", "map(1, 2) AS `odd.name`")
    annotated_df = annotate_texts(
        docs_df, lambda texts: [[len(t or "") for t in texts.to_pylist()]], "size int"
    )
    rows = sorted(map(tuple, annotated_df.collect()), key=str)
    assert rows == [(1, "a", 1, {1: 2})] * 2 + [(None, None, 0, {1: 2})]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        annotate_texts(docs_df, lambda texts: [texts], "read string").first().read
        == "a�b"
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        sorted(sample(spark.range(0, 9_000, 1, n), 500, "id").collect()) for n in (1, 7)
    ]
    assert len(samples[0]) == 500 and samples[0] == samples[1]
