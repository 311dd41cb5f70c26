from tests.compare import explain_plan
from tests.llm.corpus import documents, prose
from yearling.llm.pii_labels import weak_labels


def test_reading_weak_labels_does_not_use_python_workers(spark):
    docs_df = documents(spark, [(1, prose(50, 0)), (2, None), (3, "")])
    labels_df = weak_labels(docs_df, excerpts=30)
    assert labels_df.count() >= 30
    assert "MapInArrow" not in explain_plan(labels_df)
