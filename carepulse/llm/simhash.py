"""Near-duplicates by SimHash fingerprints that differ in few bits.

The anchors are the words of a Hamming code over 63 of the 64 bits, once for
either value of the last bit. Every fingerprint lies within one bit of an
anchor (the covering radius). Two fingerprints two bits apart have one
between them, a bit from each, so both lie within two bits of that one's
anchor: sending each fingerprint to the 2 to 33 anchors within two bits brings
every pair together. At most 2,081 fingerprints lie that close to an anchor,
which bounds each comparison whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm.components import connected_components
from carepulse.session import work_dir

SEED = 42
CHUNK = 65_536
MOST_BITS = 2


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        shingles = [joined[a:b] for a, b in zip(starts[i : min(i + CHUNK, n)].tolist(), last[i : i + CHUNK].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fp`` (64 bits as a signed long) of every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=[id_col, "fp"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def anchors(fp: str) -> Column:
    """All anchors within two bits of a fingerprint.

    Bit ``i`` (from 1) of the syndrome's parity checks covers the positions
    whose number has that bit set; the syndrome is the position to flip to
    reach the nearest code word, zero at a code word.
    """
    checks = []
    for k in range(6):
        mask = sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1)
        checks.append(f"shiftleft(bit_count({fp} & {mask}L) & 1, {k})")
    syndrome = " + ".join(checks)
    return F.expr(f"""
        flatten(transform(array({syndrome}), s -> concat(
            transform(array(0L, shiftleft(1L, 63)), top -> {fp} ^ top ^ if(s = 0, 0L, shiftleft(1L, s - 1))),
            transform(filter(sequence(1, 63), i -> i < (i ^ s)),
                      i -> {fp} ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ s) - 1)))))""")


def _spanning_links(group: np.ndarray, max_bits: int) -> list[dict]:
    """Links that connect a group as all of its close pairs would, one fewer than the members at most."""
    links, rest = [], group
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            node = front.pop()
            near = np.bitwise_count((rest ^ node).view(np.uint64)) <= max_bits  # of signed numbers it counts the absolute value
            found, rest = rest[near], rest[~near]
            links += [{"a": int(node), "b": int(x)} for x in found]
            front += list(found)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns the id, ``fp`` and ``component_id``, the smallest id reachable over
    links, one row per input row. Equal fingerprints (repeated rows, and all
    texts without words) are one node, so a group of copies costs one
    comparison. Null ids are kept; they name a group only if it has no other.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"these anchors prove pairs of at most {MOST_BITS} differing bits")
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(path)
    marked = spark.read.parquet(path)
    nodes = marked.groupBy("fp").agg(F.min(id_col).alias("least"))

    links = F.udf(lambda group: _spanning_links(np.array(sorted(group), np.int64), max_bits),
                  "array<struct<a:bigint,b:bigint>>")
    gathered = nodes.select("fp", F.explode(anchors("fp")).alias("anchor")).groupBy("anchor").agg(
        F.collect_list("fp").alias("group")).where(F.size("group") > 1)
    graph = connected_components(gathered.select(F.explode(links("group")).alias("link")).select("link.*"))
    labelled = nodes.join(graph.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    members = labelled.join(names, "component").select("fp", "component_id")
    return marked.join(members, "fp").select(id_col, "fp", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group, that of the smallest id, with all its columns.

    Ids may be null, which comes last, or repeat: a row is known by its id and
    text together, and of rows alike in both one stays.
    """
    name = F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print")).alias("name")
    found = near_duplicates(docs.select(name, F.col(text_col).alias("text")), shingle_words, max_bits, "name", "text")
    chosen = found.where(F.col("name").eqNullSafe(F.col("component_id"))).groupBy("name").count()
    named = docs.select(name, F.struct("*").alias("doc")).join(chosen, "name")
    once, several = named.where("count = 1"), named.where("count > 1").dropDuplicates(["name"])
    return once.unionByName(several).select("doc.*")
