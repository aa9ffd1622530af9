"""Language identification by words, backing off to shorter and shorter letter groups.

Known words score by their log frequency in each language. An unseen word
scores by the longest of its letter groups that are known: groups of four
letters if any is, else of three, two or one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm.counting import count_items
from carepulse.session import work_dir

UNKNOWN = "und"
LENGTHS = (4, 3, 2, 1)
# An item enters the model from this share of its occurrences in any language on,
# so a language never adds more than this many words, or letter groups of one length.
MOST_ITEMS = 50_000
_WORDS = re.compile(r"[^\W\d_]+").findall
_LETTERS = regex.compile(r"\p{L}+").findall


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    words = _WORDS(text.lower())
    # The faster pattern also takes number signs such as ½ for letters.
    return words if not words or "".join(words).isalpha() else _LETTERS(text.lower())


class LanguageModel:
    """Log frequencies by language for words and letter groups."""

    def __init__(self, languages: list[str], tables: dict[int, dict[str, np.ndarray]]):
        self.languages, self.tables = languages, tables

    @cached_property
    def scored(self) -> _Known:
        """Words scored so far, kept for all tasks of a worker process."""
        return _Known(self)

    def word(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in LENGTHS:
            table = self.tables.get(n, {})
            found = [table[g] for g in letter_groups(word, n) if g in table]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)


def letter_groups(word: str, n: int) -> list[str]:
    """Groups of ``n`` characters, the word's ends marked for groups of two and more."""
    marked = word if n == 1 else f"^{word}$"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count words and letter groups by language over all rows with a language and a text.

    The driver receives only items that make up 1/``MOST_ITEMS`` of the
    occurrences of their kind in some language. That bounds the model at any
    corpus size, and a small language keeps its words beside a large one.
    """

    def words(batch: pa.RecordBatch) -> Iterator[tuple[str, Counter]]:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield lang, Counter(words_of(text))

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[str, Counter]]:
        by_kind: dict[str, Counter] = {}
        for lang, word, count in zip(*(c.to_pylist() for c in batch.columns)):
            for n in LENGTHS:
                kind = by_kind.setdefault(f"{n}{lang}", Counter())
                for group in letter_groups(word, n):
                    kind[group] += count
        yield from by_kind.items()

    spark = docs.sparkSession
    path = work_dir(spark, "language-words")
    count_items(docs.select(F.col(text_col).alias("t"), F.col(lang_col).alias("l")).dropna(), words).write.parquet(path)
    seen = spark.read.parquet(path)
    kinds = seen.select(F.lit("0").alias("kind"), F.col("part").alias("lang"), "item", "n").unionByName(
        count_items(seen.select("part", "item", "n"), groups).select(
            F.substring("part", 1, 1).alias("kind"), F.expr("substring(part, 2)").alias("lang"), "item", "n"))
    items = kinds.groupBy("kind", "item").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    path = work_dir(spark, "language-items")
    items.write.parquet(path)
    items = spark.read.parquet(path)
    sums = items.select("kind", F.explode("by_lang")).groupBy("kind", "key").agg(F.sum("value").alias("n")).collect()
    languages = sorted({row.key for row in sums})
    totals = {kind: np.array([sum(r.n for r in sums if (r.kind, r.key) == (kind, lang)) for lang in languages], float)
              for kind in {row.kind for row in sums}}
    tables: dict[int, dict[str, np.ndarray]] = {0: {}}
    for kind, total in totals.items():
        frequent = F.lit(False)
        for lang, n in zip(languages, total.tolist()):
            frequent |= F.coalesce(F.element_at("by_lang", F.lit(lang)) * MOST_ITEMS >= n, F.lit(False))
        often = items.where((F.col("kind") == kind) & frequent).select(
            "item", *(F.coalesce(F.element_at("by_lang", F.lit(lang)), F.lit(0)) for lang in languages)).toPandas()
        counts = often.iloc[:, 1:].to_numpy(float)
        logs = np.log((counts + 0.5) / (total + 0.5 * (len(often) + 1))).astype(np.float32)
        tables[int(kind)] = dict(zip(often["item"], logs))
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text from its words alone.

    Returns the id, ``lang_pred`` and ``score`` (the share of the likeliest
    language among all, by Bayes' rule with equal priors), one row per input
    row. A null text, one without a letter, and any text under a model without
    languages are ``und`` with score 0. Of equal languages the first by name wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        known = model.scored
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                if not words or not model.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                total = known.rows[at].sum(0, dtype=np.float64)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
                known.trim()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[id_col, "lang_pred", "score"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


class _Known(dict):
    """Row numbers of words in a growing score table, so that a word is scored once."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.rows = model, np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at >= len(self.rows):
            self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
        self.rows[at] = self.model.word(word)
        return at

    def trim(self) -> None:
        """Start over once the table is large; only between texts, whose row numbers it would change."""
        if len(self) >= 300_000:
            self.clear()
