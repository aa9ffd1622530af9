"""Toxicity scores by non-negative learning from positive and unlabelled texts.

Only confirmed toxic texts are labelled; all others may hold toxic ones too.
The risk of calling an unlabelled text harmless is corrected by the share of
toxic texts (the class prior), and never counts below zero, which keeps the
model from learning the unlabelled examples by heart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = 1 << 20
_WORDS = re.compile(r"[^\W\d_]+").findall


@lru_cache(maxsize=50_000)
def _marks(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its first four, five and six letters, which inflection keeps."""
    kinds = {f"={word}", *(f"{word[:n]}" for n in (4, 5, 6) if len(word) >= n)}
    return tuple(zlib.crc32(kind.encode()) % SPACE for kind in kinds)


def features(text: str | None) -> np.ndarray:
    """Distinct features of a whole text."""
    found: set[int] = set()
    for word in set(_WORDS((text or "").lower())):
        found.update(_marks(word))
    return np.fromiter(found, np.int32, len(found))


class ToxicityModel:
    """A linear model over a few thousand selected features."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.bias = bias
        self.table = np.zeros(SPACE, np.float32)
        for at, weight in weights.items():
            self.table[at] = weight

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.table[features(text)].sum(dtype=np.float64), -30, 30))))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, kept_features: int = 4000,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk with the logistic loss by full-batch gradient steps.

    Features are those whose share among positives most exceeds what chance
    allows over the unlabelled texts. Without positives every text scores near 0.
    """
    if not positive or not unlabelled:
        return ToxicityModel({}, -10.0)
    p, u = np.zeros(SPACE), np.zeros(SPACE)
    for counts, rows in ((p, positive), (u, unlabelled)):
        for row in rows:  # one text at a time, as joined they would take several times their size
            counts[row] += 1
    p_share, u_share = p / len(positive), u / len(unlabelled)
    surplus = (p_share - u_share) / np.sqrt((u_share + 1 / len(unlabelled)) / len(positive))
    ranked = np.argsort(-surplus, kind="stable")[:kept_features]
    chosen = ranked[(surplus[ranked] > 4) & (p[ranked] >= 3)]
    place = np.full(SPACE, -1, np.int64)
    place[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [at[at >= 0] for at in (place[row] for row in rows)]
        return np.repeat(np.arange(len(rows)), [len(at) for at in found]), np.concatenate(found)

    sets = {"p": (*matrix(positive), len(positive)), "u": (*matrix(unlabelled), len(unlabelled))}
    weights, bias = np.zeros(len(chosen)), 0.0
    momentum, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        margins = {k: np.bincount(r, weights[c], n) + bias for k, (r, c, n) in sets.items()}
        calm = lambda k: np.logaddexp(0, margins[k]).mean()  # loss of calling them harmless
        gradient = np.zeros(len(chosen) + 1)

        def add(k: str, slope: np.ndarray) -> None:
            r, c, n = sets[k]
            gradient[:-1] += np.bincount(c, slope[r] / n, len(chosen))
            gradient[-1] += slope.mean()

        if calm("u") - prior * calm("p") >= 0:
            add("p", -prior * (1 - sigmoid(margins["p"])) - prior * sigmoid(margins["p"]))
            add("u", sigmoid(margins["u"]))
        else:  # below zero: step back from what the unlabelled texts were fitted to
            add("p", prior * sigmoid(margins["p"]))
            add("u", -sigmoid(margins["u"]))
        gradient[:-1] += decay * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        change = rate * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist())), bias)


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 6000, most_unlabelled: int = 12000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on the texts labelled 1 and on unlabelled ones.

    Both samples are bounded: they take each id with such a chance that about
    ``most_positive`` and ``most_unlabelled`` are expected. The chance goes by a
    hash of the id, so a run can be repeated; a repeated id is taken once, a
    null id never. The prior is the share of 1 among labelled ids. An id with
    several labels counts as toxic if any says so.
    """
    judged = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).alias("toxic_label"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text_value"))
    known = judged.withColumnRenamed(id_col, "id").join(rows.select("id"), "id", "left_semi")
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic_label").cast("long")), F.lit(0))).first()

    def drawn(chosen: DataFrame, n: int, most: int) -> DataFrame:
        return chosen.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, most / max(n, 1)) * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([features(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], names=["id", "marks"])

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("marks", T.BinaryType())])

    def sample(chosen: DataFrame) -> list[np.ndarray]:
        once = chosen.select("id", "text_value").mapInArrow(run, schema).groupBy("id").agg(F.min("marks").alias("marks"))
        return [np.frombuffer(row.marks, np.int32) for row in once.orderBy("id").collect()]

    toxic = drawn(known.where("toxic_label = 1").select("id"), n_toxic, most_positive)
    positive = rows.join(F.broadcast(toxic), "id", "left_semi")  # about ``most_positive`` ids
    return fit(sample(positive), sample(drawn(rows, rows.count(), most_unlabelled)), n_toxic / max(n_known, 1))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, all other columns kept. A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([sent.value.score(text.as_py()) for text in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))
