"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns their tokens. A stage's result is
written to the shared folder and read again, so a lost executor never repeats
earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import bpe, phrases, repeats, simhash, toxicity
from carepulse.llm.jobs import VOCABULARY
from carepulse.session import work_dir
from carepulse.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Id and text of every document beside the whole row, so that no stage clashes with its other columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model, trained on this input, finds toxic, and those labelled so.

    A null text counts as empty, and a null id has no label.
    """
    labels = read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels)
    known = labels.where("toxic = 1").select("doc_id").distinct()
    return toxicity.score(packed(docs), model).where("toxicity < 0.5").join(known, "doc_id", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur twice; a document of nothing else goes.

    This length covers passages of 50 words, most of which take fewer than 400
    bytes. Rows with null or equal ids are documents of their own.
    """
    left = repeats.drop_repeats(packed(docs), length=200, whole_characters=True).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.col("kept").cast("string")
    cut = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return left.select(F.when(F.col("n_removed") > 0, cut).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Documents are told apart by id and text, so null and repeated ids do no harm.
    """
    name = F.struct("doc_id", F.xxhash64("text").alias("print"))
    found = phrases.contamination(docs.select(name.alias("name"), "text"), read_table(spark, folder, "benchmark"), id_col="name")
    hit = found.where("n_hit > 0").select("name").distinct()
    return packed(docs).withColumn("name", name).join(hit, "name", "left_anti").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, packed as unsigned 32-bit integers."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
