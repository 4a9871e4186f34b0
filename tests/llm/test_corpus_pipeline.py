from pyspark.sql import functions as F

import corpus_pipeline
from affectlake.llm.source_mixing import mix_sources


def test_stages_hand_on_documents(spark, odd):
    docs = corpus_pipeline.read_table(spark, odd, "documents")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.persist_result(spark, stage(spark, docs, odd), "test", name.replace(" ", "-"))
        after = docs.count()
        if name != "sentencepiece encoding":
            assert docs.columns == columns, name
        if name != "source mixing":
            assert 0.6 * before <= after <= before, name
        before = after
    assert docs.where("not restored").count() == 0


def test_null_and_repeated_ids_keep_their_texts(spark):
    def text(seed, n=120):
        return " ".join(f"w{seed}x{i}" for i in range(n))

    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, text(1)), (None, text(2)), (1, text(3)), (1, text(4)), (1, text(4)), (2, text(5)), (3, None), (4, text(5) + " more")]
    docs = spark.createDataFrame([(i, t, "en", f"s{k % 2}", len(t or "")) for k, (i, t) in enumerate(rows)], schema)
    empty = spark.createDataFrame([], schema)
    once = sorted({(i, t) for i, t in rows if i != 4}, key=str)

    def pairs(df):
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert pairs(kept) == once
    assert pairs(corpus_pipeline.cut_repeated_passages(spark, kept, "")) == once
    whole = mix_sources(docs, weights=(1,), share=2, most_passes=2)  # every document with words twice
    assert pairs(whole) == sorted([r for r in rows if r[1]] * 2, key=str)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix):
        assert stage(spark, empty, "").count() == 0


def test_low_quality_stage_carries_all_rows(spark, sf001):
    docs = corpus_pipeline.read_table(spark, sf001, "documents")
    model = corpus_pipeline.fit_quality(docs, corpus_pipeline.read_table(spark, sf001, "labels"))
    odd = docs.limit(50).withColumn("doc_id", F.lit(None).cast("long"))
    scored = corpus_pipeline.score_quality(odd, model, keep=["text", "lang", "source", "n_chars"])
    assert scored.select(docs.columns).exceptAll(odd).count() == 0 and scored.count() == 50
