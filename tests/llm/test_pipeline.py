from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
    packed = run(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
