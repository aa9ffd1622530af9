"""The operators applied to the stored tables.

Every job takes a session and the folder of the tables and returns one row per
document, page or conversation.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import (
    bpe, classlm, langid, multiindex, phrases, quality, repeats, resampling, simhash, toxicity, urls, vectorcodes,
)
from carepulse.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [
    urls.UrlRule("allow", "com/"),
    urls.UrlRule("block", "example.com/en/"),
    urls.UrlRule("allow", "www.example.com/en/"),
    urls.UrlRule("block", "net/es/"),
    urls.UrlRule("block", "net/fr/"),
]


def split_of(id_col: str, parts: int) -> Column:
    """A fixed split of ids into parts for held-out tests; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts, F.lit(0))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = split_of("doc_id", 4) == 2
    found = langid.identify(docs, langid.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokens_of_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = bpe.encode(read_table(spark, folder, "documents"), path)
    return bpe.decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def verdicts_on_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page, aliases included."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = split_of("doc_id", 5) == 0
    model = toxicity.train(docs.where(~held_out), read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by fingerprints of three-word shingles, two bits apart at most."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def contamination_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document and the words they cover."""
    found = phrases.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def model_scores_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model score of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = split_of("doc_id", 7) == 2
    model, scores = classlm.train_and_score(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that stand in a string of 400 bytes found twice, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.drop_repeats(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors by cosine for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return multiindex.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def codes_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = vectorcodes.compress(read_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2, scale=256)
    rows = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words and more, drawn by likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=25, least_words=20, seed="7")
