"""One entry point per corpus job: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``.  Every job works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import (alignment, byte_bpe, decontamination, exact_dedup, html_text, line_dedup, quality, sharding, simhash, substring_dedup, tree_bpe,
                         warc, whitening)
from pitlane.llm.spans import row_key
from pitlane.llm.storage import written


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all pages as web archives and list what is read back: size, digest and type of each record."""
    index = warc.write_archives(_table(spark, source_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates: every document's fingerprint and the smallest id of its component."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages that occur in an earlier one, and where those were."""
    return substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents")).select("doc_id", "text", "removed")


def encoded_documents(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents: number of tokens, digest of the ids, digest of the decoded bytes.

    ``vocabulary`` is a file of token ranks, by default the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.round_trip(_table(spark, source_dir, "documents"), ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model learnt from the labels of those that are not held out."""
    docs = _table(spark, source_dir, "documents")
    model = quality.train(docs, _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For all documents, the lines that an equal or nearly equal earlier line makes redundant."""
    docs = _table(spark, source_dir, "documents")
    gone = line_dedup.repeated_lines(docs).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    keys = docs.select("doc_id", row_key(docs.doc_id, docs.text).alias("doc"))
    removed = F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>"))
    return keys.join(gone, "doc", "left").select("doc_id", F.size(removed).alias("removed_lines"), removed.alias("removed"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = _table(spark, source_dir, "pages")
    return pages.select("page_id", "url", html_text.extracted(pages.html).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies: every document with the one of its group that stays."""
    return exact_dedup.copy_groups(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents to shards with equal numbers of rows, keeping equal texts together."""
    docs = _table(spark, source_dir, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    body = F.coalesce("text", F.lit(""))
    rows = written(docs.select(F.col("doc_id").cast("long").alias("id"), size.alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.md5(body.cast("binary")).alias("digest")), "sizes")
    total = rows.count()
    links = sharding.copy_links(rows, "digest", most=max(2, total // (4 * shards)), whole=-(-total // shards))
    dealt = sharding.balanced_shards(rows, links, shards)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _tokenizer_file(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokenizations(spark: SparkSession, source_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align two tokenizations of all documents: groups of tokens that end together, and how common their links are.

    ``first`` is a byte-level BPE file, ``second`` a SentencePiece model; both are by default in the folder TOKENIZER_DIR.
    """
    vocabulary = tree_bpe.Vocabulary(_tokenizer_file(first, "byte_bpe_50k.json"), special_tokens=False)
    with open(_tokenizer_file(second, "piece_bpe_32k.model"), "rb") as file:
        found = alignment.align(_table(spark, source_dir, "documents"), vocabulary, file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*[c for c in found.columns if c != "groups"], digest.alias("groups_sha256"))


def rejoined_encodings(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents by halves and decode them: number of tokens, digest of the ids in 32 bits each, digest of the text.

    ``vocabulary`` is a byte-level BPE file in JSON, by default the one in the folder TOKENIZER_DIR.
    """
    tokens = tree_bpe.Vocabulary(_tokenizer_file(vocabulary, "byte_bpe_50k.json"))
    return tree_bpe.digests(tree_bpe.decode(tree_bpe.encode(_table(spark, source_dir, "documents"), tokens), tokens))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest components, each with the variance 1: one row per vector and component."""
    numbers = whitening.whole_numbers(_table(spark, source_dir, "embeddings"))
    model, error = whitening.fitted(numbers)
    share = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = whitening.whitened(numbers, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(share, F.col("at")).cast("double").alias("explained"), F.lit(error).alias("identity_error"))
