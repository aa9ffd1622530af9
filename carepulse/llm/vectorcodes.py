"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are fitted by k-means on whole numbers, so that the same table always
gives the same codes. Most vectors keep their entry from round to round, and
bounds in the manner of Drake and Hamerly save looking at the others: every part
remembers its few closest entries with a lower bound on each distance, and one
outer bound on all remaining entries. As entries move, bounds shrink by as much.
Only entries whose bound no longer rules them out are measured again, exactly.
How many entries are remembered follows from how many the last round needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.session import work_dir

# Components count as no more than this after scaling, so that squared distances fit 64 bits.
MOST = 1 << 26
FAR = np.iinfo(np.uint16).max
STATE = "near binary, lower binary, outer binary, needed int, code binary, error bigint"


@dataclass
class Bounds:
    """For one part of many vectors: closest entries in order, their lower bounds, and the outer bound."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray


def _squares(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return sum((values[:, c, None] - entries[:, c]) ** 2 for c in range(values.shape[1]))


def _root(squares: np.ndarray, up: bool = False) -> np.ndarray:
    """Square roots as whole numbers, rounded down or up."""
    root = np.floor(np.sqrt(squares.astype(np.float64))).astype(np.int64)
    root -= root * root > squares
    return root + (root * root < squares) if up else root


def measure_all(values: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, Bounds]:
    """Squared distance to the nearest entry (the first of equals), and bounds with ``kept`` entries."""
    squares = _squares(values, entries)
    order = squares.argsort(axis=1, kind="stable")[:, : kept + 1]
    closest = np.take_along_axis(squares, order, 1)
    roots = np.minimum(_root(closest), FAR)
    outer = roots[:, kept] if kept < len(entries) else np.full(len(values), FAR)
    return closest[:, 0], Bounds(order[:, :kept], roots[:, :kept], outer)


def measure_some(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds, kept: int) -> tuple[np.ndarray, Bounds, np.ndarray]:
    """As ``measure_all``, after entries ``moved`` by as much; also how many entries each vector had to look at."""
    kept = min(kept, old.near.shape[1])
    lower = np.maximum(old.lower - moved[old.near], 0)
    outer = np.minimum(np.maximum(old.outer - moved.max(), 0), lower[:, kept:].min(1, initial=FAR))
    near, lower = old.near[:, :kept], lower[:, :kept]
    now = ((values - entries[near[:, 0]]) ** 2).sum(1)
    # The least bound from each place on. Entries from the first place on where it exceeds the present distance are ruled out.
    rest = np.minimum.accumulate(np.column_stack((lower, outer))[:, ::-1], axis=1)[:, ::-1]
    open_ = rest**2 <= now[:, None]
    needed = np.maximum(open_.sum(1), 1)
    squares, near, lower = now.copy(), near.copy(), lower.copy()
    for width in np.unique(needed[(needed > 1) & (needed <= kept)]).tolist():
        rows = np.flatnonzero(needed == width)
        some = near[rows, :width]
        exact = ((values[rows, None, :] - entries[some]) ** 2).sum(2)
        order = np.lexsort((some, exact), axis=1)
        near[rows, :width] = np.take_along_axis(some, order, 1)
        exact = np.take_along_axis(exact, order, 1)
        squares[rows], lower[rows, :width] = exact[:, 0], np.minimum(_root(exact), FAR)
    lower[needed == 1, 0] = np.minimum(_root(now[needed == 1]), FAR)
    lost = np.flatnonzero(needed > kept)
    if len(lost):
        squares[lost], found = measure_all(values[lost], entries, kept)
        near[lost], lower[lost], outer[lost] = found.near, found.lower, found.outer
    return squares, Bounds(near, lower, outer), needed


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
    """Codes, errors and new bounds of all rows; without ``moved`` every entry is measured."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = batch.column(1).flatten().to_numpy().reshape(n, parts, width)
            old = [None] * parts
            if moved is not None:
                near, lower, outer = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t).reshape(n, parts, -1).astype(np.int64)
                                      for c, t in ((2, "u1"), (3, "<u2"), (4, "<u2")))
                old = [Bounds(near[:, p], lower[:, p], outer[:, p, 0]) for p in range(parts)]
            error, needed, found = np.zeros(n, np.int64), np.ones(n, np.int64), []
            for p in range(parts):
                if moved is None:
                    squares, bounds = measure_all(values[:, p], books[p], kept)
                else:
                    squares, bounds, looked = measure_some(values[:, p], books[p], moved[p], old[p], kept)
                    needed = np.maximum(needed, looked)
                error += squares
                found.append(bounds)
            near = np.stack([b.near for b in found], 1).astype("u1")
            state = (near, np.stack([b.lower for b in found], 1).astype("<u2"), np.stack([b.outer for b in found], 1).astype("<u2"))
            packed = [pa.array([row.tobytes() for row in column], pa.binary()) for column in (*state, near[:, :, 0])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *packed[:3], pa.array(needed, pa.int32()), packed[3], pa.array(error)],
                names=["row", "numbers", "near", "lower", "outer", "needed", "code", "error"])

    given = rows.select("row", "numbers", *(("near", "lower", "outer") if moved is not None else ()))
    return given.mapInArrow(run, T.StructType([*given.schema.fields[:2], *T.StructType.fromDDL(STATE).fields]))


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; one without parts stays."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, width)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), "u1").reshape(-1, parts)
            place = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, place, values)
            counts += np.bincount(place, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), *(pa.array(sums[used, c]) for c in range(width))], names=["entry", "n", *names])

    names = [f"s{c}" for c in range(width)]
    totals = rows.select("numbers", "code").mapInArrow(run, ", ".join(f"{c} bigint" for c in ("entry", "n", *names)))
    out = books.reshape(-1, width).copy()
    for row in totals.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names)).collect():
        out[row.entry] = [row[c] // row.n for c in names]
    return out.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Code every vector, and return the codebooks as whole numbers by part, entry and component.

    Components count as ``scale`` times their value, rounded down. Codebooks
    start from the vectors with the smallest ids and are refitted ``rounds``
    times. The table keeps its other columns in the struct ``row`` beside
    ``code`` (a byte for each part) and ``error`` (the squared distance to the
    coded vector, in scaled units). Vectors that are null or hold null or
    non-finite components are left out, as are those of another length than the
    first; that length must divide into ``parts``. Fewer vectors than
    ``entries`` give smaller codebooks, and none an empty table.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so it names 1 to 256 entries")
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    vector = F.col(vector_col)
    finite = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST))))
    rows = vectors.where(finite).select(
        F.struct(*(F.col(c) for c in vectors.columns if c != vector_col)).alias("row"), F.transform(vector, number).alias("numbers"))
    firsts = [r.numbers for r in rows.orderBy(f"row.{id_col}", "numbers").select("numbers").limit(entries).collect()]
    size = len(firsts[0]) if firsts else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components do not divide into {parts} parts")
    books = np.array([r for r in firsts if len(r) == size], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    rows = rows.where(F.size("numbers") == size)
    if not firsts:
        return rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    moved, kept = None, max(1, books.shape[1] // 4)
    for done in range(rounds + 1):
        _assign(rows, books, moved, kept).write.parquet(f"{folder}/{done}")
        rows = spark.read.parquet(f"{folder}/{done}")
        if done == rounds:
            break
        if moved is not None:
            kept = min(kept, max(rows.agg(F.percentile_approx("needed", 0.95)).first()[0], books.shape[1] // 8, 1))
        means = _means(rows, books)
        moved, books = _root(((means - books) ** 2).sum(2), up=True), means
    return rows.select("row", "code", "error"), books
