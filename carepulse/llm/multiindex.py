"""Nearest vectors by an inverted multi-index.

The two halves of the vectors are quantised separately, so a few centroids for
each half cut the space into many cells: their pairs. A query visits the cells
in order of its summed distance to both centroids, taken from a heap, until they
hold enough entries, which are then compared exactly. How many are enough is
measured on a sample of queries searched in full, so the recall asked for is
reached on vectors of any kind.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import work_dir

# Vectors that the centroids are learned from, and queries that the number of visits is measured on.
FITTED = 20_000
MEASURED = 200
# No more centroids for each half than this, which bounds the table of cells by its square.
MOST_CENTROIDS = 1024
ENTRIES_PER_CELL = 16
# Entries and queries that one task compares at a time.
BLOCK = 20_000


@dataclass
class MultiIndex:
    """Centroids of both halves, entries of each cell, and how many of them a query visits."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    visits: int = 0

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their centroids."""
        cut = self.halves[0].shape[1]
        return tuple(_squares(part, centroids) for part, centroids in zip((unit[:, :cut], unit[:, cut:]), self.halves))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        first, second = self.distances(unit)
        return first.argmin(1) * len(self.halves[1]) + second.argmin(1)

    def visited(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells by summed distance until they hold ``visits`` entries."""
        a, b = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
        first, second = first[a].tolist(), second[b].tolist()
        heap, found, entries = [(first[0] + second[0], 0, 0)], [], 0
        while heap and entries < self.visits:
            _, i, j = heapq.heappop(heap)
            cell = a[i] * len(b) + b[j]
            if self.sizes[cell]:
                found.append(cell)
                entries += int(self.sizes[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):  # each pair enters from one side only
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        return found


def _squares(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def _centroids(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """K-means from evenly spread rows; a centroid without rows stays where it is."""
    found = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(rows, found).argmin(1)
        counts = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        found[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return found


def units(column: pa.ListArray) -> np.ndarray:
    """Vectors of length one; dividing by the largest component first keeps extreme ones in range."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def usable(vector: Column) -> Column:
    """Neither null nor all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spread(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal cells to blocks of about ``most`` rows: the first block of each cell, and over how many it is dealt."""
    parts = np.maximum(1, -(-sizes // most))
    large = np.where(parts > 1, parts, 0)
    return np.cumsum(np.where(parts > 1, 0, sizes)) // most + np.cumsum(large) - large, parts


def _measure_visits(entries: DataFrame, index: MultiIndex, queries: np.ndarray, k: int, recall: float) -> int:
    """Entries to visit so that this share of the true neighbours of ``queries`` lies in visited cells."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = queries @ units(batch.column(0)).T
            best = np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, : k + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), best.shape[1])), pa.array(np.take_along_axis(near, best, 1).ravel()),
                 pa.array(batch.column(1).to_numpy()[best].ravel())], names=["query", "near", "cell"])

    order = Window.partitionBy("query").orderBy(F.desc("near"))
    found = entries.select("vector", "cell").mapInArrow(compare, "query bigint, near double, cell bigint").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank").between(2, k + 1)).collect()  # the first is the query itself
    first, second = index.distances(queries)
    needed = [0]
    for row in found:
        sums = (first[row.query][:, None] + second[row.query][None, :]).ravel()
        needed.append(int(index.sizes[sums <= sums[row.cell]].sum()))
    return max(k + 1, int(np.quantile(needed, recall, method="higher")))


def _nearest_in_block(k: int):
    """The ``k`` nearest visited entries of every query of one block."""

    def compare(entries: pa.Table, probes: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if entries.num_rows and probes.num_rows:
            rows = units(entries["vector"].combine_chunks())
            names, cell = np.unique(entries["cell"].to_numpy(), return_inverse=True)
            asked, cells = units(probes["vector"].combine_chunks()), probes["cells"].combine_chunks()
            owner = np.repeat(np.arange(len(asked)), np.diff(cells.offsets.to_numpy()))
            visited = np.zeros((len(asked), len(names)), bool)
            visited[owner, np.searchsorted(names, cells.flatten().to_numpy())] = True
            for i in range(0, len(asked), 256):
                near = np.where(visited[i : i + 256][:, cell], asked[i : i + 256] @ rows.T, -2.0)
                least = np.partition(near, max(0, len(rows) - k), axis=1)[:, max(0, len(rows) - k)]
                query, entry = np.nonzero((near >= least[:, None] - 1e-9) & (near > -2))
                # A matrix product may round equal pairs differently, so what is kept is measured again one by one.
                out[0].append(query + i)
                out[1].append(entry)
                out[2].append((asked[query + i] * rows[entry]).sum(1))
        query, entry, score = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)
        return pa.table({"query": probes["query"].take(pa.array(query)), "ids": entries["ids"].take(pa.array(entry)),
                         "score": pa.array(score, pa.float64())})

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal
    scores the smaller id comes first, and a query has fewer rows if there are
    fewer candidates. About ``recall`` of the true neighbours are found.
    Vectors that are null or zero, or hold null or non-finite components, take
    no part, nor do those of another length than most of the sample. Equal
    vectors are searched for and compared once; as they tie, only the smallest
    ids of each can be among the nearest.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "multi-index")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FITTED).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return empty
    lengths = np.diff(sample.offsets.to_numpy())
    size = int(np.bincount(lengths).argmax())
    fitted = units(sample.filter(pa.array(lengths == size)))
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    order = Window.partitionBy("vector").orderBy("id")
    rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    count = max(1, min(MOST_CENTROIDS, len(fitted), int((distinct.count() / ENTRIES_PER_CELL) ** 0.5)))
    halves = _centroids(fitted[:, : size // 2], count), _centroids(fitted[:, size // 2 :], count)
    index = MultiIndex(halves, np.zeros(count * count, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(units(batch.column(0))))], names=[*batch.schema.names, "cell"])

    item = rows.schema["vector"].dataType.simpleString()
    distinct.mapInArrow(place, f"vector {item}, ids array<bigint>, cell bigint").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    asked.select("vector").distinct().mapInArrow(place, f"vector {item}, cell bigint").withColumn(
        "query", F.monotonically_increasing_id()).write.parquet(f"{folder}/queries")
    searched = spark.read.parquet(f"{folder}/queries")

    def per_cell(table: DataFrame) -> np.ndarray:
        sizes = np.zeros(count * count, np.int64)
        for row in table.groupBy("cell").count().collect():
            sizes[row.cell] = row["count"]
        return sizes

    index.sizes, askers = per_cell(entries), per_cell(searched)
    measured = searched.orderBy(F.xxhash64("query")).limit(MEASURED).select("vector").toArrow()["vector"].combine_chunks()
    if not len(measured):
        return empty
    index.visits = _measure_visits(entries, index, units(measured), k, recall)
    (first, parts), (own, own_parts) = _spread(index.sizes, BLOCK), _spread(askers, BLOCK)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that holds visited cells."""
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                query, cells = some.column(2).to_numpy(), some.column(1).to_numpy()
                group = own[cells] + query % own_parts[cells]
                at, blocks, visited = [], [], []
                for n, (a, b) in enumerate(zip(*index.distances(units(some.column(0))))):
                    by_block: dict[int, list[int]] = {}
                    for cell in index.visited(a, b):
                        for block in range(first[cell], first[cell] + parts[cell]):
                            by_block.setdefault(block, []).append(cell)
                    at += [n] * len(by_block)
                    blocks += by_block
                    visited += by_block.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), pa.array(group[at], pa.int64()), pa.array(query[at], pa.int64()), some.column(0).take(pa.array(at, pa.int64())),
                     pa.array(visited, pa.list_(pa.int64()))], names=["block", "group", "query", "vector", "cells"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, mixed = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(first[cells] + mixed % parts[cells])], names=["vector", "ids", "cell", "block"])

    searched.select("vector", "cell", "query").mapInArrow(
        probe, f"block bigint, group bigint, query bigint, vector {item}, cells array<bigint>").write.parquet(f"{folder}/probes")
    probes = spark.read.parquet(f"{folder}/probes")
    dealt = entries.withColumn("mixed", F.pmod(F.xxhash64("vector"), F.lit(2**31))).mapInArrow(
        deal, f"vector {item}, ids array<bigint>, cell bigint, block bigint")
    wanted = dealt.join(spark.read.parquet(f"{folder}/probes").select("block", "group").distinct(), "block")
    found = wanted.groupBy("block", "group").cogroup(probes.groupBy("block", "group")).applyInArrow(
        _nearest_in_block(k + 1), "query bigint, ids array<bigint>, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.join(searched.select("query", "vector").join(top, "query"), "vector").where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
