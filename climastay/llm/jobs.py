"""Corpus jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of a folder.

Each job is a function of (spark, folder) that applies one operator to a whole table and derives
compact columns, such as digests and counts, from its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm import (
    alignment, bpe, exact_dedup, html_text, licenses, mixing, neighbours, phrases, repeats, sharding, simhash,
    token_counts, toxicity,
)
from climastay.sources.tables import read_table


def byte_bpe_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language per document, by a model fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.grade_documents(spark, docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(spark, read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), byte_bpe_file())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of each document and of the text that they decode to."""
    return bpe.round_trip(read_table(spark, folder, "documents"), byte_bpe_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, at their target weights, takes of each document."""
    return mixing.mix_table(spark, read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, and how completely their notices stand there."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        named(F.col("places.label")).alias("base_labels"),
        named(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document in 24 shards of equally many rows."""
    return sharding.shard(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_vectors(spark, read_table(spark, folder, "embeddings"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return html_text.extract_text(spark, pages, html_text.train(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model correspond in each document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.score_links(spark, read_table(spark, folder, "documents"), byte_bpe_file(), pieces)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes and more that stand earlier in the corpus."""
    found = repeats.remove_repeats(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return phrases.collocations(spark, read_table(spark, folder, "documents"))
