"""The corpus pipeline over small tables; all texts are made up for the test."""

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, scratch):
    draw = random.Random(8)
    clean = [" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(60)]
    junk = [" ".join([word] * 60).upper() + "!!" for word in "buy now cheap win".split() * 10]
    near = clean[0].split()
    near[30] = "changed"
    texts = clean + junk + [clean[1], " ".join(near), clean[2] + " " + " ".join(f"b{k}" for k in range(20))]
    rows = [(k, text, "en", "made up", len(text)) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(5, " ".join(f"b{k}" for k in range(20)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {row.doc_id for row in corpus_pipeline.run(spark, scratch).collect()}
    assert kept == set(range(60))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
