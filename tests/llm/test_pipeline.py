import corpus_pipeline
from estatelake.llm.storage import stored
from tests.llm.rows import documents, odd_documents, sentence


def landed(docs, folder):
    spark = docs.sparkSession
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(500, 30))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_what_it_should(spark, scratch_dir):
    texts = [sentence(i, 200) for i in range(30)]
    texts += [texts[3], sentence(40, 100) + " " + sentence(500, 30), sentence(41, 200) + " jo@ex.org"]
    docs, kept = documents(spark, texts), []
    folder = landed(docs, scratch_dir)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
        kept.append((name, docs.select("doc_id").distinct().count()))
        if name == "personal_data":
            assert docs.where("text LIKE '%<email>'").count() == 1 and docs.where("text LIKE '%@%'").count() == 0
    assert kept == [("quality", 33), ("near_duplicates", 32), ("decontamination", 31), ("personal_data", 31), ("packing", 31)]
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == 31


def test_odd_rows_pass_all_stages(spark, scratch_dir):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        folder = f"{scratch_dir}/{docs.count()}"
        landed(docs, folder)
        for name, stage in corpus_pipeline.STAGES:
            out = stored(stage(spark, docs, folder))
            assert name == "packing" or out.dtypes == docs.dtypes
            docs = out
