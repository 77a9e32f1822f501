"""Corpus jobs over the stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import (
    bpe_transducer,
    collocations,
    cover_tree,
    html_template,
    line_templates,
    multiprobe,
    packing,
    quality,
    sentence_spans,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
)
from fitloom.sources.tables import read_table

TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of a third of the ids.

    That third (``crc32`` of the id, remainder 1 by 3) is marked ``held_out``
    and serves to measure the model.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "worst_sentence")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, up to 4 differing bits)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentences of passages that occur earlier in the corpus."""
    return sentence_spans.drop_repeated_spans(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of up to 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics and verdict of every document; documents labelled as good are the trusted ones."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return quality.quality_rules(read_table(spark, data_dir, "documents"), trusted)


def word_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_counts.token_count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return read_table(spark, data_dir, "documents").select("doc_id", bpe_transducer.round_trip("text").alias("x")).select("doc_id", "x.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector id, among all other vectors."""
    return cover_tree.top_inner_products(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    texts = html_template.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten nearest vectors, by Euclidean distance, of every hundredth vector id."""
    return multiprobe.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use is from every other source of its language, and the terms it favours."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"), least=30, top=50)


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most firmly."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), least=30, top=2000)
