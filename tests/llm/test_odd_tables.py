"""Every corpus query on tables that are empty, or full of nulls, repeats, odd texts and clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skylane.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
PROSE = " ".join(f"word{i} and more of it, said the {i % 7} of them" for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "é\U0001f600 中文 \u0000 end", PROSE, PROSE, PROSE + " tail", "same line\n" * 50, "x" * 200_000, PROSE * 40]
ROWS = {
    "documents": [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", None) for i, t in enumerate(TEXTS)],
    "labels": [(i, None if i % 5 == 0 else i % 2, None) for i in range(len(TEXTS))],
    "pages": [(0, None, None), (1, "", ""), (2, "no scheme", None), (3, "http://A.example.NET/en/x?q", None), (4, "http://", None)],
    "embeddings": [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (100, [1.0, 2.0]), (101, [-1.0, 0.5])],
}
QUERIES = {
    "documents": [
        queries.text_languages, queries.near_duplicate_documents, queries.recurring_lines, queries.personal_data,
        queries.repeated_passages, queries.quality_verdicts, queries.source_mixture, queries.license_notices,
    ],
    "pages": [queries.url_verdicts],
}
# Names that the operators use for columns of their own.
CLASHING = """
    above before best block class component_id count doc group held_out high host inside key least level line low mark mix n
    n_removed n_shingles node open order other own parts path place position positions q query_id rank removed repeat root row rule
    score set sets shard size slope source_size spans stack sweep taken target task times tokens turn up v verdict weight whole words
""".split()


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame(ROWS[name] if request.param == "odd" else [], schema)
        table.withColumns({c: F.lit("extra") for c in CLASHING}).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("table, query", [(t, q) for t, found in QUERIES.items() for q in found])
def test_one_row_for_every_row(spark, folder, table, query):
    key = "page_id" if table == "pages" else "doc_id"
    expected = [r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect()]
    assert sorted(r[key] for r in query(spark, folder).collect()) == sorted(expected)


def test_vectors_that_are_not_numbers_take_no_part(spark, folder):
    found = {(r.query_id, r["rank"]): r.vec_id for r in queries.similar_vectors(spark, folder).collect()}
    if "odd" in folder:
        assert found == {(0, 1): 100, (0, 2): 101, (100, 1): 0, (100, 2): 101}
    else:
        assert not found


def test_every_document_is_packed_whole(spark, folder):
    pieces = queries.packed_sequences(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    found = pieces.collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["n"] == r["all"] for r in found)


def test_pipeline_runs(spark, folder):
    corpus_pipeline.run(spark, folder).collect()
