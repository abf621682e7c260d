import corpus_pipeline
from tidewater.llm.exact_dedup import squeezed
from tidewater.llm.storage import materialize, table


def test_every_stage_works_on_what_the_one_before_kept(spark, sf_dir):
    docs = table(spark, sf_dir, "documents")
    columns, texts = docs.columns, docs.select("doc_id", "text")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf_dir), "tested_stage")
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty(), name
        if name == "exact dedup":
            assert kept.count() == docs.select(squeezed(docs.text)).distinct().count() == kept.select(squeezed(kept.text)).distinct().count()
        docs = kept
    _, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, sf_dir).select("doc_id").distinct().count() == docs.count() < texts.count()


def test_stages_take_empty_tables(spark, sf_dir):
    docs = table(spark, sf_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, sf_dir).isEmpty()
