"""Jobs over a table folder: each is a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    bpe, language_id, language_model, licenses, mixing, near_vectors, ngram_join, packing, sharding, top_products, warc)
from logweave.llm.tables import documents, embeddings, pages, written
from logweave.session import work_path

SEQUENCE_TOKENS = 1024
SHARDS = 40


def byte_bpe() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one fold in ``folds``, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    docs = documents(spark, root).withColumn("held_out", held_out(4))
    model = language_id.learn_languages(docs.filter("not held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 5-word shingles overlap by 80 percent or more."""
    return ngram_join.similar_documents(documents(spark, root))


def token_sequences(docs: DataFrame) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a sequence of 1,024."""
    cut = packing.pieces(docs, byte_bpe(), SEQUENCE_TOKENS, ids=True)
    return packing.pack(written(cut, "pieces"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in token sequences of 1,024, with a checksum of its ids there."""
    return packing.measured(token_sequences(documents(spark, root)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 uniformly shuffled shards whose row counts differ by one at most."""
    docs = documents(spark, root)
    sharded = sharding.shuffled_shards(docs.withColumn("_row", F.xxhash64(*docs.columns)), ["doc_id", "_row"], SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings at a cosine of 0.95 or more: links and components."""
    return near_vectors.linked_vectors(embeddings(spark, root))


def nearest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best inner products of every 50th embedding with all others."""
    return top_products.top_products(embeddings(spark, root), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds or repeats."""
    path = work_path(spark, "warc")
    warc.write_warc(pages(spark, root), path)
    page = lambda name: F.split(name, ":")[2].cast("long")
    return warc.read_warc(spark, path, payloads=False).select(
        page(F.col("id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page(F.col("refers")).alias("refers_to"), "complete")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a language model of six folds in seven."""
    return language_model.score_texts(documents(spark, root), held_out(7))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents state, with where they do."""
    return licenses.find_licenses(documents(spark, root))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    encoded = bpe.encode_texts(documents(spark, root).select("doc_id", "text"), byte_bpe())
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(encoded, byte_bpe()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
