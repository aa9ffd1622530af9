"""Draws documents by how much they resemble a target set of texts.

Words and pairs of neighbouring words are counted in hashed buckets. A bucket
that the target uses more than the corpus gains weight, and a document's weight
is the mean over its words and pairs. Noise that depends on the id alone turns
the highest scores into a random draw by weight.

A bucket is a checksum, which can go on from a word to its successor. For
frequent words the checksum so far, and for pairs of the most frequent ones the
bucket, is worked out once and sent to all tasks; all other words and pairs are
hashed where they stand. Both ways give the same buckets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.session import work_dir

BUCKETS = 10_000
# A word is frequent from this share of all words on, so there are never more than this many.
MOST_WORDS = 20_000
# Pairs of this many most frequent words are looked up.
MOST_PAIRED = 1_000
# Upper-case letters become lower-case, and every other character below 128 but digits and letters separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


class Head:
    """Checksum states of the frequent words and buckets of the most frequent pairs."""

    def __init__(self, words: list[bytes]):
        self.numbers = {word: i for i, word in enumerate(words)}
        self.sums = np.array([crc32(word) for word in words], np.int64)
        self.states = np.array([crc32(word + b" ") for word in words], np.int64)
        often = words[:MOST_PAIRED]
        pairs = [crc32(b, a) % BUCKETS for a in self.states[: len(often)].tolist() for b in often]
        self.pairs = np.array(pairs, np.int64).reshape(len(often), len(often))

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """Buckets of all words, then of all pairs of neighbours."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        known = numbers >= 0
        sums, states = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        sums[known], states[known] = self.sums[numbers[known]], self.states[numbers[known]]
        rare = np.flatnonzero(~known)
        sums[rare] = [crc32(words[i]) for i in rare.tolist()]
        states[rare] = [crc32(b" ", s) for s in sums[rare].tolist()]
        left, right = numbers[:-1], numbers[1:]
        often = (left >= 0) & (right >= 0) & (left < len(self.pairs)) & (right < len(self.pairs))
        pairs = np.empty(max(0, len(words) - 1), np.int64)
        pairs[often] = self.pairs[left[often], right[often]]
        rest = np.flatnonzero(~often)
        pairs[rest] = [crc32(words[i + 1], state) % BUCKETS for i, state in zip(rest.tolist(), states[rest].tolist())]
        return np.concatenate((sums % BUCKETS, pairs))


def frequent_words(texts: DataFrame, scratch: str) -> list[bytes]:
    """Words by falling frequency that make up 1/``MOST_WORDS`` of all words.

    Such a word has that share in at least one task. So a task passes on only
    words that have it there, and few words are shuffled at any corpus size. A
    word near the limit may be missed for that; it is then hashed like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        total = 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                total += len(words)
                held.update(words)
            if len(held) > 20 * MOST_WORDS:
                yield packed(held, total)
                held, total = Counter(), 0
        yield packed(held, total)

    def packed(held: Counter, total: int) -> pa.RecordBatch:
        often = {word: n for word, n in held.items() if n * MOST_WORDS >= total}
        return pa.RecordBatch.from_arrays(
            [pa.array([None, *often], pa.binary()), pa.array([total, *often.values()], pa.int64())], names=["word", "n"])

    texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(scratch)
    counts = texts.sparkSession.read.parquet(scratch)
    total = counts.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * MOST_WORDS >= total)).orderBy(F.desc("n"), "word")
    return [bytes(row.word) for row in often.select("word").collect()]


def _features(texts: DataFrame, head: Head, kept: T.StructType) -> DataFrame:
    """Buckets of every text (the last column) as packed 16-bit numbers, and its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = sent.value
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                counts, packed = [], []
                for text in some.columns[-1]:
                    words = words_of(text.as_py())
                    counts.append(len(words))
                    packed.append(head.buckets(words).astype("<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:-1], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=[*kept.names, "n_words", "buckets"])

    sent = texts.sparkSession.sparkContext.broadcast(head)
    return texts.mapInArrow(run, T.StructType([*kept.fields, *T.StructType.fromDDL("n_words bigint, buckets binary").fields]))


def _totals(features: DataFrame) -> np.ndarray:
    """Exact number of features in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                held += np.bincount(np.frombuffer(packed.as_py(), "<u2"), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(held)], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in features.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, target over corpus, rounded down."""
    s, t = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: str, name: object) -> int:
    """Thousandths of a Gumbel variate, rounded down, fixed by seed and id."""
    h = int(sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: str = "7",
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns for every document its id, ``n_features`` (words and pairs),
    ``weight``, ``score`` and ``rank``, which is null unless it is drawn; of
    equal scores the smaller id is drawn first. A null text has no words and
    weight 0. Rows with the same id have the same noise but are drawn one by one.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "resampling")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    aims = target.select(F.col(text_col).cast("binary").alias("text"))
    head = Head(frequent_words(texts.select("text"), f"{folder}/words"))
    ids = T.StructType([texts.schema["id"]])
    _features(texts, head, ids).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    gain = gains(_totals(features), _totals(_features(aims, head, T.StructType([]))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights, scores = [], [], []
            for name, packed in zip(batch.column(0).to_pylist(), batch.column(2)):
                found = gain[np.frombuffer(packed.as_py(), "<u2")]
                sizes.append(len(found))
                weights.append(int(found.sum()) // max(1, len(found)))
                scores.append(weights[-1] + noise(seed, name))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, pa.int64()) for c in (sizes, weights, scores))], names=["id", "n_words", "n_features", "weight", "score"])

    features.mapInArrow(weigh, T.StructType([*ids.fields, *T.StructType.fromDDL(
        "n_words bigint, n_features bigint, weight bigint, score bigint").fields])).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    # Ranks need no sort in one task: scores are whole numbers of a few digits, so counts per score place each of them.
    able = F.col("n_words") >= least_words
    by_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    better = Window.partitionBy(F.lit(0)).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = by_score.select("score", F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"))
    drawn = scored.where(able).count() * percent // 100
    within = Window.partitionBy("score", able).orderBy("id")
    ranked = scored.join(before, "score", "left").withColumn("place", F.col("before") + F.row_number().over(within))
    return ranked.select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))
