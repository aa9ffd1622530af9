"""Removes passages that occur more than once, found by sorting suffixes.

Every window of ``length`` bytes has a key: the least hash of the pieces in it,
which are long enough that two texts rarely share one by chance. Equal windows have equal keys, so only windows whose key occurs
twice can repeat. These are cut out with their surroundings and dealt to
shards by key. A task sends each distinct excerpt once, for copies only its
digest. A shard's distinct excerpts that share a key with others are
suffix-sorted, and two suffixes that share ``length`` bytes mark a repeated
window.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm.suffixes import suffixes_down

PIECE = 64
SPREAD = 32
BLOCK = 500_000
FILTER_BITS = 1 << 27
MOST_PRINTS = 500_000
END = b"\xff"  # never part of UTF-8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def piece_bytes(length: int) -> int:
    """Size of the pieces that stand for a window: up to ``PIECE`` bytes, at most a third of the window, a power of two."""
    return min(PIECE, 1 << max(0, (length // 3).bit_length() - 1))


class Windows:
    """The windows of one text in runs that share their least piece, and the marks in it.

    A run has a ``key`` and reaches from start ``first`` to before ``end``.
    Marks are pieces chosen by their own hash alone (one in ``SPREAD``), so a
    window that holds a mark found only once in the corpus cannot repeat.
    """

    def __init__(self, data: bytes, length: int):
        keys, starts, marks, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        bits, self.piece = np.uint64((BLOCK + length).bit_length()), piece_bytes(length)
        for low in range(0, len(data) - length + 1, BLOCK):
            size = min(len(data) - low, BLOCK + length - 1)
            part = np.frombuffer(data, np.uint8, size, low).astype(np.uint64) + np.uint64(1)
            step, factor = 1, 0x9E3779B97F4A7C15
            while step < self.piece:
                part = part[:-step] * np.uint64(factor) + part[step:]
                step, factor = 2 * step, factor * factor % 2**64
            part ^= part >> np.uint64(29)
            part *= np.uint64(0xBF58476D1CE4E5B9)
            own = BLOCK if low + BLOCK <= len(data) - length else len(part)  # the rest belongs to the next block
            mark = np.flatnonzero((part[:own] >> np.uint64(12)) % np.uint64(SPREAD) == 0)
            marks.append(part[mark] >> np.uint64(12) | np.uint64(1 << 52))
            places.append(mark + low)
            # The low bits rank equal pieces by place, so a window's least piece is its leftmost one. Equal windows
            # that overlap thus have pieces of their own, and never share a run.
            ranked = (part >> bits << bits) | np.arange(len(part), dtype=np.uint64)
            least = _least(ranked, length - self.piece + 1)
            new = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
            keys.append(part[(least[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] >> np.uint64(12))
            starts.append(new + low)
        self.length = length
        self.key, self.first = np.concatenate(keys).astype(np.int64), np.concatenate(starts)
        self.end = np.append(self.first[1:], len(data) - length + 1)[: len(self.first)]
        self.mark, self.place = np.concatenate(marks).astype(np.int64), np.concatenate(places)

    def repeatable(self, bitmap: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Key, first start and end of what is left of each run without windows that cannot repeat."""
        bit = np.concatenate((self.key, self.mark)) % FILTER_BITS
        known = (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        known, once = known[: len(self.key)], self.place[~known[len(self.key) :]]
        for key, first, end in zip(self.key[known].tolist(), self.first[known].tolist(), self.end[known].tolist()):
            inside = once[np.searchsorted(once, first) : np.searchsorted(once, end + self.length - self.piece)].tolist()
            for mark in inside:  # windows from here to there would hold the mark
                if first < mark + self.piece - self.length:
                    yield key, first, min(end, mark + self.piece - self.length)
                first = max(first, mark + 1)
            if first < end:
                yield key, first, end


def _bitmap_of_repeated(rows: DataFrame, length: int) -> np.ndarray:
    """A fixed-size bitmap of keys that occur twice or more. Keys that share a bit only cost work."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.zeros(0, np.int64)]
            for text in batch.column(2):
                windows = Windows(text.as_py() or b"", length)
                held += [windows.key, windows.mark]
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    keys = rows.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part.bits, np.uint8)
        bitmap[(part.bucket - 1) * len(bits) : part.bucket * len(bits)] = bits
    return bitmap


def _repeated_places(stored: np.ndarray, numbers: list[int], offsets: dict[int, int], sizes: dict[int, int], length: int,
                     held: int, folder: str) -> dict[int, list]:
    """For each of the excerpts ``numbers``, the runs of its windows that also start elsewhere in them, by suffix sorting."""
    if not numbers:
        return {}
    with tempfile.TemporaryFile(dir=folder) as file:
        for number in numbers:
            file.write(stored[offsets[number] : offsets[number] + sizes[number] + length])  # with the mark at its end
        size = file.tell()
        file.flush()
        text = np.memmap(file, np.uint8, "r", shape=(size,))
        repeated = np.zeros(size + 1, bool)
        last = -1
        for block in suffixes_down(text, length, folder, held):
            alike, places = block[:, 1] >= length, block[:, 0]
            repeated[places[alike]] = True
            repeated[np.concatenate(([last], places[:-1]))[alike]] = True
            last = places[-1]
    out, at = {}, 0
    for number in numbers:
        edges = np.flatnonzero(np.diff(repeated[at : at + sizes[number]].astype(np.int8), prepend=0, append=0))
        out[number] = edges.reshape(-1, 2).tolist()
        at += sizes[number] + length
    return out


def _shard_spans(length: int, held: int):
    """For one shard, the repeated windows of every excerpt as byte spans of its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        keys, rows, twins, firsts, excerpts, offsets, sizes, at = [], [], [], [], [], {}, {}, 0
        with tempfile.TemporaryDirectory() as folder, tempfile.TemporaryFile(dir=folder) as file:
            for batch in batches:
                for column, held_back in enumerate((keys, rows, twins, firsts)):
                    held_back.append(batch.column(column).to_numpy())
                found = np.empty(batch.num_rows, np.int64)
                for i, (print_, excerpt) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5))):
                    found[i] = number = numbers.setdefault(print_, len(numbers))
                    if excerpt.is_valid and number not in offsets:
                        data = excerpt.as_py()
                        file.write(data + END)
                        offsets[number], sizes[number] = at, len(data) - length + 1
                        at += len(data) + 1
                excerpts.append(found)
            if not at:
                return
            numbers.clear()
            file.flush()
            keys, excerpts, rows, twins, firsts = (np.concatenate(x) for x in (keys, excerpts, rows, twins, firsts))
            times = np.bincount(excerpts)
            key_of = np.empty(len(times), np.int64)
            key_of[excerpts] = keys
            _, group, texts = np.unique(key_of, return_inverse=True, return_counts=True)
            # Windows of different excerpts can only be equal under one key, so an excerpt alone with its key needs no sorting.
            places = _repeated_places(np.memmap(file, np.uint8, "r", shape=(at,)), np.flatnonzero(texts[group] > 1).tolist(),
                                      offsets, sizes, length, held, folder)
        spans = []
        for number, many in enumerate(times.tolist()):
            if many > 1:  # all of an excerpt that occurs twice repeats
                spans.append([(0, sizes[number])])
            else:
                spans.append(places.get(number, []))
        for i in range(0, len(rows), 50_000):
            out = [(row, twin, first + a, first + b - 1 + length)
                   for row, twin, first, number in zip(*(x[i : i + 50_000].tolist() for x in (rows, twins, firsts, excerpts)))
                   for a, b in spans[number]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["row", "twin", "begin", "end"])

    return run


def drop_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                 held: int = 4_000_000, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    All columns stay; ``kept`` (binary) has the remaining bytes, ``n_bytes``
    and ``n_removed`` count bytes, ``n_spans`` the maximal removed runs. Both
    occurrences go, whether in one text or two; they may overlap. Strings never
    cross rows. A null text counts as empty; equal rows remove each other.
    Columns of these names in the input are replaced. ``held`` bounds the
    tuples that a shard's queues keep in memory. A cut may fall inside a
    character; ``whole_characters`` leaves its other bytes out of ``kept`` too,
    which is then valid UTF-8.
    """
    spark = docs.sparkSession
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added)
    # Two hashes name a row. Equal rows share the name, and have equal spans anyway.
    name = [F.xxhash64(id_col, text_col).alias("row"), F.xxhash64(text_col, id_col).alias("twin")]
    texts = docs.select(*name, F.col(text_col).cast("binary").alias("text"))
    sent = spark.sparkContext.broadcast(_bitmap_of_repeated(texts, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sent.value
        sent_before: set[bytes] = set()
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out: list[tuple] = []
                for row, twin, text in zip(*(batch.column(c)[i : i + 500] for c in range(3))):
                    row, twin, data = row.as_py(), twin.as_py(), text.as_py() or b""
                    for key, first, end in Windows(data, length).repeatable(bitmap):
                        excerpt = data[first : end + length - 1]
                        print_ = blake2b(excerpt, digest_size=16).digest()
                        out.append((key, row, twin, first, print_, None if print_ in sent_before else excerpt))
                        sent_before.add(print_)
                if len(sent_before) > MOST_PRINTS:
                    sent_before.clear()
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    names = ["key", "row", "twin", "first", "print", "excerpt"]
    # Shards are cut small; each sorts its text within the memory of one task.
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    excerpts = texts.mapInArrow(
        cut, "key bigint, row bigint, twin bigint, first bigint, print binary, excerpt binary").repartition(shards, "key")
    spans = excerpts.mapInArrow(_shard_spans(length, held), "row bigint, twin bigint, begin bigint, end bigint").groupBy("row", "twin").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    named = docs.select(*name, F.struct(*(F.col(c) for c in docs.columns)).alias("doc"))
    joined = named.join(spans, ["row", "twin"], "left").select(
        "doc", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"),
        F.coalesce(F.col(f"doc.{text_col}").cast("binary"), F.lit(b"")).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for begins, ends, text in zip(batch.column(1), batch.column(2), batch.column(3)):
                data, pieces, reach, removed, runs = text.as_py(), [], 0, 0, 0
                for begin, end in zip(begins.as_py() or (), ends.as_py() or ()):
                    if begin > reach or not runs:
                        pieces.append(data[reach:begin])
                        runs += 1
                        reach = begin
                    removed += max(0, end - reach)
                    reach = max(reach, end)
                pieces.append(data[reach:])
                if runs and whole_characters:
                    pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
                for column, value in zip(out, (b"".join(pieces), len(data), removed, runs)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out[0], pa.binary()), *(pa.array(c, pa.int64()) for c in out[1:])], names=["doc", *added])

    schema = T.StructType([joined.schema["doc"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(name, T.LongType()) for name in added[1:])])
    return joined.mapInArrow(remove, schema).select("doc.*", *added)
