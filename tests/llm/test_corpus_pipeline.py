"""The whole corpus pipeline on invented documents, with odd rows and one planted case for each stage."""

import random

import corpus_pipeline


def test_pipeline_with_missing_ids_and_repeated_rows(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    clean = [(i, prose(60), "en", "ab"[i % 2]) for i in range(40)]
    item, copied = prose(30), prose(80)
    rows = [*clean, clean[0], clean[0],
            (None, "too short", "en", "a"), (100, "same words again " * 30, "en", "a"), (101, None, None, None),
            (None, copied, "en", "a"), (None, copied + " end", "en", "a"), (103, copied, "en", "b"), (102, copied + " too", "en", "b"),
            (None, prose(20) + " " + item, "en", "a"), (105, item + " " + prose(20), "en", "b"),
            (None, prose(40) + " write to someone@mail.example " + prose(20), "en", "a")]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == ["doc_id", "text", "lang", "source"]
        left.append(docs.count())
    assert left == [49, 44, 42, 42]
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert {(i, t) for i, t, *_ in clean} < texts and (102, copied + " too") in texts
    assert [t.count("<EMAIL>") for i, t in texts if i is None] == [1] and "someone@" not in str(texts)
    assert corpus_pipeline.mix_by_source(spark, docs, str(tmp_path)).where("copies > 0").count() > 30

    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
