import corpus_pipeline
from rows import documents, prose


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    shared, item = prose(900, 40), prose(901, 30)
    clean = [prose(i, 150) for i in range(60)]
    # Made-up insults stand for toxic text.
    toxic = [prose(100 + i, 60) + " grubling snotface" * 3 for i in range(60)]
    texts = clean + toxic + [clean[3], clean[4] + " " + shared, prose(950, 90) + " " + shared, item + prose(951, 90), None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert set(kept["toxicity"]) == {*range(60), *range(120, 125)}
    assert set(kept["near_duplicates"]) == {*range(60), *range(121, 125)}
    cut = kept["repeated_passages"]
    assert cut[121].text.strip() == shared and cut[122].text.strip() == prose(950, 90)
    assert cut[122].n_chars == len(cut[122].text) and cut[7].text == clean[7]
    assert set(kept["benchmark_leaks"]) == set(kept["packing"]) == {*range(60), 121, 122, 124}
