import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, prose, write_tables
from tests.llm.test_quality import make_low_quality_text
from yearling.llm.pieces import PieceModel
from yearling.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    SCHEMAS,
    resolve_tokenizer_path,
)
from yearling.sources.frames import create_small_df

BENCHMARK_ITEM = prose(30, 999)
CLEAN_DOCS = {n: prose(90, n) for n in range(120)}
LOW_QUALITY_DOCS = {n: make_low_quality_text(n) for n in range(200, 260)}
# The email address is synthetic.
INJECTED_DOCS = {
    300: CLEAN_DOCS[5],
    301: replace_random_words(CLEAN_DOCS[6], 1, 0),
    302: f"{prose(40, 302)} {BENCHMARK_ITEM} {prose(20, 303)}",
    303: f"{prose(60, 304)} kim@example.org {prose(30, 305)}",
}


def test_pipeline_applies_all_stages(spark, tmp_path):
    tables = {
        "documents": [
            (n, t, "aa", "web", len(t))
            for n, t in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    doc_ids, token_ids, _ = zip(
        *collect_rows(corpus_pipeline.run(spark, write_tables(tmp_path, tables)))
    )
    texts = (
        PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        .decode(pa.array(token_ids))
        .to_pylist()
    )
    masked_text = INJECTED_DOCS[303].replace("kim@example.org", "[EMAIL]")
    assert dict(zip(doc_ids, texts)) == CLEAN_DOCS | {303: masked_text}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, stage):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(30_000, 0)])
    ]
    rows += [rows[4], (None, None, None, None, None)]
    conflicting_cols = [
        f"'own' AS {column}"
        for column in ("quality", "kept", "item_id", "spans", "ids")
    ]
    docs_df = create_small_df(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", *conflicting_cols
    )
    result_df = stage(
        spark, docs_df, write_tables(tmp_path, {"benchmark": [(0, BENCHMARK_ITEM)]})
    )
    assert len(result_df.collect()) == len(rows) - (name == "near_duplicates")
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_rows(result_df.select(docs_df.columns[5:]))) == {
            ("own",) * 5
        }
