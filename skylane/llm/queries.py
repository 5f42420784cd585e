"""Corpus queries: each applies one operator to its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm import language, lines, mixture, neighbours, notices, packing, passages, periods, personal, quality, similar, turns, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left once passages of 20 words seen earlier are removed, as a digest."""
    cut = passages.drop_repeated_passages(_table(spark, data_dir, "documents"), size=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix by source weights takes, in the order of first use in training."""
    placed = mixture.schedule(_table(spark, data_dir, "documents"), carry=["doc_id"])
    columns = ["doc_id", *(f"mix.{c}" for c in ("size", "source_size", "target", "taken", "positions"))]
    return placed.select(*columns).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all tokenised documents and their places in sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, repetition and symbol counts, and whether rules and line labels keep it."""
    docs = _table(spark, data_dir, "documents")
    return quality.judge(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language of its whole text; a quarter of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    model = language.learn(docs.where(fold != 2), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    held_out = F.coalesce(fold == 2, F.lit(False)).alias("held_out")
    return language.detect(docs, model).select("doc_id", held_out, "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and a digest of personal data in plain form, and all spans with disguised ones."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s.disguised)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


URL_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether URL rules allow or block its address, and the rule that says so."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one, exact, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text without lines whose template recurs across documents, and how many lines went."""
    docs = _table(spark, data_dir, "documents")
    return lines.drop_lines(docs.select("doc_id", "text"), lines.recurring_templates(docs), count="n_dropped")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its set of five-word shingles and the group of near duplicates it belongs to."""
    return similar.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def periodic_texts(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs (number, the longest one, a digest of all) and a digest of the text without repeats."""
    found = periods.collapse_runs(docs)
    order = lambda a, b: F.when(a.length != b.length, b.length - a.length).when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period)
    longest = F.get(F.array_sort("runs", lambda a, b: order(a, b).cast("int")), F.lit(0))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


# Phrases that count wherever their words stand in this order.
PLAIN_NOTICES = [
    notices.Notice("mit", "under the mit license"),
    notices.Notice("apache-2", "apache license version 2"),
    notices.Notice("cc-by-nc", "cc by nc"),
]


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the places of plain licence phrases, and the licences that these and misspelled notices name."""
    found = notices.find_notices(_table(spark, data_dir, "documents"), PLAIN_NOTICES + notices.NOTICES)
    plain = F.filter("notices", lambda n: n.notice < len(PLAIN_NOTICES))
    starts = F.transform(plain, lambda n: n.start)
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(plain).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.score)), F.lit(0.0)).alias("score"),
    )


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` in ``conversations``, the faults among its ``rows``, the cheapest repair and a digest of the result.

    A conversation without rows has no faults and needs no edits.
    """
    cut = turns.segments(rows)
    edits = turns.cheapest_edits(cut)
    total = lambda name: F.sum(name).alias(name)
    faults = cut.groupBy("conv_id").agg(
        (F.max("last_turn") - F.min("first_turn") + 1 - F.max("turns")).alias("gaps"), *map(total, ("blank", "duplicate", "truncated", "illegal"))
    )
    repaired = turns.digests(turns.repaired_turns(rows, edits)).withColumnRenamed("sha256", "repaired_sha256")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = ids.join(faults, "conv_id", "left").join(edits, "conv_id", "left").join(repaired, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
