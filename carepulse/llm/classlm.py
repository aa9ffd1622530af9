"""Scores texts with a class-based bigram model.

Exchange clustering puts each frequent word into the class under which its
neighbours are likeliest. Every other word of the training texts then joins a
class by the same measure, chosen in the tasks. A text's probability is that of
its sequence of classes times that of each word within its class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm.counting import count_items
from carepulse.session import work_dir

# Shares of all tokens from which a word takes part in the exchange, or is sent
# to every task; so there are never more than this many such words.
MOST_EXCHANGED = 100_000
MOST_SENT = 500_000
# Words and occurrences that a task gathers before it passes its sums on.
MOST_HELD = 200_000
MOST_PENDING = 1_000_000
# Classes are numbered below this.
CLASS_CODES = 65_536


@dataclass
class ClassModel:
    """Counts and classes of the frequent words, sizes of the classes and their transitions.

    Classes ``k`` and ``k + 1`` are words without a class and text ends.
    ``classes`` holds the class of each frequent word, then these two.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    follows: np.ndarray
    tokens: int
    types: int
    texts: int

    def numbers(self, text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
        """Word numbers of a text (-1: not among the frequent) and its words."""
        words = (text or b"").lower().split()
        return np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words)), words

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """Places in ``classes``, with the text end before and after."""
        end = len(self.classes) - 1
        return np.concatenate(([end], np.where(numbers < 0, end - 1, numbers), [end]))


def _numbered(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Every text as packed places in ``classes``, its ends included, so that no later pass splits words again."""
    sent, path = docs.sparkSession.sparkContext.broadcast(model), work_dir(docs.sparkSession, "numbered-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            slots = [model.slots(model.numbers(text.as_py())[0]).astype("<u4").tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary())], names=["slots"])

    docs.select("text").mapInArrow(run, "slots binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _neighbours(numbered: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each frequent word, all others and ends: how often each class stands before and after."""
    sent, k, size = numbered.sparkSession.sparkContext.broadcast(classes), int(classes.max()) + 1, len(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, held = sent.value, np.zeros(size * 2 * k, np.int64)
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            slots = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4").astype(np.int64)
            left, right = slots[:-1], slots[1:]
            inside = ~((left == size - 1) & (right == size - 1))  # the end of one text and the start of the next
            left, right = left[inside], right[inside]
            np.add.at(held, right * 2 * k + classes[left], 1)
            np.add.at(held, left * 2 * k + k + classes[right], 1)
        table = held.reshape(size, 2 * k)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *(pa.array(table[seen, c]) for c in range(2 * k))], names=["slot", *(f"n{c}" for c in range(2 * k))])

    columns = [f"n{c}" for c in range(2 * k)]
    rows = numbered.mapInArrow(run, ", ".join(f"{c} bigint" for c in ["slot", *columns]))
    summed = rows.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((size, 2 * k))
    if len(summed):
        table[summed["slot"].to_numpy(int)] = summed[columns].to_numpy(float)
    return table


def _transitions(classes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log probability of each class after each other."""
    k = around.shape[1] // 2
    follows = np.zeros((k, k))
    np.add.at(follows, classes, around[:, k:])
    return np.log((follows + 0.1) / (follows.sum(1, keepdims=True) + 0.1 * k))


def _likeliest(around: np.ndarray, counts: np.ndarray, classes: np.ndarray, after: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The class under which each word and its neighbours are likeliest, given where all others are."""
    k, free = len(after), len(after) - 2
    gain = around[:, :k] @ after[:, :free] + around[:, k:] @ after[:free].T
    gain -= counts[:, None] * np.log(size[None, :] + np.where(classes[:, None] == np.arange(free), 0, counts[:, None]) + 1e-9)
    return gain.argmax(1)


def _exchange(classes: np.ndarray, around: np.ndarray, counts: np.ndarray, sweep: int) -> np.ndarray:
    """Move every second word to its likeliest class."""
    k = around.shape[1] // 2
    best = _likeliest(around[:-2], counts, classes[:-2], _transitions(classes, around), np.bincount(classes[:-2], counts, k)[: k - 2])
    moved = classes.copy()
    turn = np.arange(len(classes) - 2) % 2 == sweep % 2
    moved[:-2][turn] = best[turn]
    return moved


def _join_classes(docs: DataFrame, model: ClassModel, around: np.ndarray) -> DataFrame:
    """``item``, ``n`` and likeliest ``class`` of every word that took no part in the exchange."""
    k = around.shape[1] // 2
    after, size = _transitions(model.classes, around), np.bincount(model.classes[:-2], model.counts, k)[: k - 2]
    sent, columns = docs.sparkSession.sparkContext.broadcast(model), [f"n{c}" for c in range(2 * k)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, cells, pending = sent.value, {}, [], 0
        for batch in batches:
            for text in batch.column(0):
                numbers, words = model.numbers(text.as_py())
                path, rare = model.classes[model.slots(numbers)], np.flatnonzero(numbers < 0)
                rows = np.fromiter((held.setdefault(words[i], len(held)) for i in rare.tolist()), np.int64, len(rare)) * 2 * k
                cells += [rows + path[rare], rows + k + path[rare + 2]]
                pending += len(rare)
                if len(held) >= MOST_HELD or pending >= MOST_PENDING:
                    yield from packed(held, cells)
                    held, cells, pending = {}, [], 0
        if held:
            yield from packed(held, cells)

    def packed(held: dict[bytes, int], cells: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        table = np.bincount(np.concatenate(cells), minlength=len(held) * 2 * k).reshape(-1, 2 * k)
        words = list(held)
        for i in range(0, len(words), 20_000):
            part = np.ascontiguousarray(table[i : i + 20_000].T)
            yield pa.RecordBatch.from_arrays([pa.array(words[i : i + 20_000], pa.string()), *map(pa.array, part)], names=["item", *columns])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch.column(i + 1).to_numpy() for i in range(2 * k)]).astype(float)
            n = table[:, :k].sum(1)
            best = _likeliest(table, n, np.full(len(n), k - 2), after, size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int64)), pa.array(best)], names=["item", "n", "class"])

    sums = docs.select("text").mapInArrow(gather, ", ".join(["item string", *(f"{c} bigint" for c in columns)])).groupBy("item").agg(
        *(F.sum(c).alias(c) for c in columns))
    return sums.mapInArrow(choose, "item string, n bigint, class bigint")


def _paths(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """The classes along every text (``id``, ``text``), ends included, as packed numbers in ``path``.

    ``base`` and ``inside`` sum the logarithms of the words' counts and of their
    shares in their classes. Rare words first stand as words without a class;
    the count and class of those that the training texts hold are joined. The
    result is written down, as both training and scoring use it.
    """
    spark, sent = docs.sparkSession, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        base = np.log10(np.append(model.counts, 0) + 1.0)  # the last stands for rare words
        inside = np.append(np.log10(model.counts / model.sizes[model.classes[:-2]]), 0.0)
        types = (pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.string()))
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            out: list[list] = [[] for _ in types]
            for text in batch.column(2):
                numbers, words = model.numbers(text.as_py())
                rare = np.flatnonzero(numbers < 0)
                values = (len(words) + 1, base[numbers].sum(), inside[numbers].sum(),
                          model.classes[model.slots(numbers)].astype("<u2").tobytes(), rare + 1, [words[i] for i in rare.tolist()])
                for column, value in zip(out, values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(out, types))],
                names=["row", "id", "n_tokens", "base", "inside", "path", "places", "items"])

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema["id"].dataType), *T._parse_datatype_string(
        "n_tokens bigint, base double, inside double, path binary, places array<int>, items array<string>").fields])
    path = work_dir(spark, "text-classes")
    docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(run, schema).write.parquet(path)
    texts = spark.read.parquet(path)
    sizes = F.array(*(F.lit(float(n)) for n in model.sizes))
    found = texts.select("row", F.explode(F.arrays_zip("places", "items")).alias("rare")).select(
        "row", F.col("rare.places").alias("place"), F.col("rare.items").alias("item")).join(counts, "item").groupBy("row").agg(
        F.collect_list(F.col("place") * F.lit(CLASS_CODES) + F.col("class")).alias("classes"),
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.sum(F.log10(F.col("n") / F.get(sizes, F.col("class").cast("int")))).alias("shares"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for path, classes in zip(batch.column("path"), batch.column("classes")):
                whole = np.frombuffer(path.as_py(), "<u2").copy()
                if classes.is_valid:
                    places, found = np.divmod(classes.values.to_numpy(), CLASS_CODES)
                    whole[places] = found
                paths.append(whole.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "n_tokens", "base", "inside")), pa.array(paths, pa.binary())],
                names=["id", "n_tokens", "base", "inside", "path"])

    filled = work_dir(spark, "text-paths")
    added = lambda known, rare: (F.col(known) + F.coalesce(rare, F.lit(0.0))).alias(known)
    texts.join(found, "row", "left").select("id", "n_tokens", added("base", "more"), added("inside", "shares"), "path", "classes").mapInArrow(
        fill, T.StructType([schema[c] for c in ("id", "n_tokens", "base", "inside", "path")])).write.parquet(filled)
    return spark.read.parquet(filled)


def _follows(paths: DataFrame, k: int) -> np.ndarray:
    """How often each class stands after each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(k * k, np.int64)
        for batch in batches:
            for path in batch.column(0):
                path = np.frombuffer(path.as_py(), "<u2").astype(np.int64)
                held += np.bincount(path[:-1] * k + path[1:], minlength=k * k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(held)], names=["cell", "n"])

    table = np.zeros(k * k)
    for cell, n in paths.select("path").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        table[cell] = n
    return table.reshape(k, k)


def _cluster(rows: DataFrame, classes: int, sweeps: int) -> tuple[ClassModel, DataFrame]:
    """The model of all texts but for its transitions, and all words with count and class."""

    def words(batch: pa.RecordBatch) -> Iterator[tuple[str, Counter]]:
        for text in batch.column(0):
            yield "", Counter((text.as_py() or b"").lower().split())

    def frequent(counts: DataFrame, most: int) -> tuple[dict[bytes, int], np.ndarray, pd.DataFrame]:
        often = counts.where(F.col("n") * most >= tokens).toPandas().sort_values(["n", "item"], ascending=[False, True])
        return {w.encode(): i for i, w in enumerate(often["item"])}, often["n"].to_numpy(np.int64), often

    spark, k = rows.sparkSession, classes + 2
    path = work_dir(spark, "word-counts")
    count_items(rows, words).select("item", "n").write.parquet(path)
    counts = spark.read.parquet(path)
    texts = rows.count()
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + texts
    numbers, n, often = frequent(counts, MOST_EXCHANGED)
    start = np.concatenate((np.arange(len(n)) % classes, [classes, classes + 1])).astype(np.int64)
    model = ClassModel(numbers, n, start, np.zeros(k), np.zeros((k, k)), tokens, types + (texts > 0), texts)
    numbered = _numbered(rows, model)
    for sweep in range(sweeps):
        model.classes = _exchange(model.classes, _neighbours(numbered, model.classes), n.astype(float), sweep)

    often["class"] = model.classes[:-2]
    path = work_dir(spark, "word-classes")
    _join_classes(rows, model, _neighbours(numbered, model.classes)).unionByName(
        spark.createDataFrame(often, "item string, n bigint, class bigint")).write.parquet(path)
    counts = spark.read.parquet(path)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        model.sizes[row["class"]] = row.n
    model.words, model.counts, often = frequent(counts, MOST_SENT)
    model.classes = np.concatenate((often["class"].to_numpy(np.int64), [classes, classes + 1]))
    return model, counts


def train(docs: DataFrame, text_col: str = "text", classes: int = 16, sweeps: int = 4) -> tuple[ClassModel, DataFrame]:
    """Learn from all rows; returns the model and all words with count and class (``item``, ``n``, ``class``).

    Only words above a fixed share of all tokens reach the driver. An empty
    table gives a model without words.
    """
    rows = docs.select(F.col(text_col).cast("binary").alias("text"))
    model, counts = _cluster(rows, classes, sweeps)
    model.follows = _follows(_paths(rows.select(F.lit(0).alias("id"), "text"), model, counts), classes + 2)
    return model, counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (add-one unigrams), ``score`` (the class model) and
    ``perplexity``, one row per input row. A null text has only its end. Counts
    and classes of rare words are joined, those of frequent words are sent
    along. Words not seen in training share one class of their own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return _scored(_paths(texts, model, counts), model).withColumnRenamed("id", id_col)


def train_and_score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", classes: int = 16,
                    sweeps: int = 4) -> tuple[ClassModel, DataFrame]:
    """Learn from the rows where ``learn`` is true and score all, as ``train`` and ``score`` do, looking up all words once."""
    texts = docs.select(F.struct(F.col(id_col).alias("id"), learn.alias("learn")).alias("id"), F.col(text_col).cast("binary").alias("text"))
    model, counts = _cluster(texts.where("id.learn").select("text"), classes, sweeps)
    paths = _paths(texts, model, counts)
    model.follows = _follows(paths.where("id.learn"), classes + 2)
    return model, _scored(paths, model).withColumn("id", F.col("id.id")).withColumnRenamed("id", id_col)


def _scored(paths: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of texts from the classes along them."""
    end, base_log = math.log10(model.texts + 1), math.log10(model.tokens + model.types + 1)
    follows, unseen, empty = model.follows, len(model.follows) - 2, model.texts == 0
    steps = np.log10((follows + 1) / (follows.sum(1, keepdims=True) + len(follows)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, base, inside = (batch.column(c).to_numpy() for c in ("n_tokens", "base", "inside"))
            known, total = np.zeros(len(base), np.int64), inside.copy()
            for i, path in enumerate(batch.column("path")):
                path = np.frombuffer(path.as_py(), "<u2")
                known[i] = len(path) - 1 - (path == unseen).sum() - empty
                total[i] += steps[path[:-1], path[1:]].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, (n_tokens, known, base + end - base_log * n_tokens, total, 10 ** (-total / n_tokens)))],
                names=["id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    schema = T.StructType([paths.schema["id"], *T._parse_datatype_string(
        "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double").fields])
    return paths.mapInArrow(run, schema)
