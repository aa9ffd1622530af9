"""Corpus counts of strings: added up in each task, then over tasks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HELD = 400_000


def count_items(rows: DataFrame, items: Callable[[pa.RecordBatch], Iterator[tuple[str, Counter]]]) -> DataFrame:
    """Total ``n`` of each ``item`` in each ``part``, over all rows.

    ``items`` gives, for a batch, counters by part. A task passes its sums on
    whenever it holds ``MOST_HELD`` items, so its memory stays bounded however
    many distinct items there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for part, counts in items(batch):
                held.setdefault(part, Counter()).update(counts)
            if sum(map(len, held.values())) >= MOST_HELD:
                yield from packed(held)
                held = {}
        yield from packed(held)

    def packed(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for part, counts in held.items():
            keys, values = list(counts), list(counts.values())
            for i in range(0, len(keys), 50_000):
                k = keys[i : i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(k), pa.string()), pa.array(k, pa.string()),
                     pa.array(values[i : i + 50_000], pa.int64())], names=["part", "item", "n"])

    return rows.mapInArrow(run, "part string, item string, n bigint").groupBy("part", "item").agg(F.sum("n").alias("n"))
