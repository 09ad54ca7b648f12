import corpus_pipeline
from rosterflow.session import store


def test_stages_hand_on_documents(spark, sf01, docs, labels, odd_docs):
    rows = store(docs.unionByName(odd_docs.select(docs.columns)), "pipeline-test")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = store(stage(spark, rows, sf01), "pipeline-test")
        assert rows.schema.names == docs.columns and rows.count() > 0
    placed = corpus_pipeline.STAGES[-1][1](spark, rows, sf01)
    assert placed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
