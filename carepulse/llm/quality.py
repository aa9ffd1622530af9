"""Quality rules: a table of thresholds compiled into one projection.

All measures are Spark expressions over the text, so the rules run inside the
scan's own tasks, without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "dans", "du", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une",
    "con", "de", "del", "el", "en", "las", "los", "no", "por", "se", "y",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``measure`` lies within ``low`` and ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value, ok = F.expr(self.measure), F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok


# Ratios are taken over words or lines; a text without any has failed the base rules already.
RULES = (
    Rule("word length", "word_chars / n_words", 2.0, 12.0),
    Rule("symbols per word", "n_symbols / n_words", high=0.1),
    Rule("stop words", "n_stop_words / n_words", low=0.06),
    Rule("repeated lines", "n_dup_lines / n_lines", high=0.3),
    Rule("exclamations per word", "n_exclamations / n_words", high=0.2),
)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules use, one row per input row.

    A null text counts as empty and has zero everywhere. Words are runs
    without ASCII white space. ``n_repeat_words`` counts the words inside any
    run of eight words that occurs twice or more in the text, the first
    occurrence included; runs are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("t")).select(
        "id", "t",
        F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("w"),
        F.filter(F.split("t", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashes = F.transform("w", lambda word: F.xxhash64(word))
    rows = rows.select("id", "t", "w", "lines", hashes.alias("h"))
    last = F.size("h") - WINDOW
    runs = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("h", i + k) for k in range(WINDOW))),
    )).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("id", "t", "w", "lines", runs.alias("runs"))
    twice = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = F.when(twice, F.sort_array(F.transform("runs", lambda r, i: F.struct(r.alias("r"), i.alias("i")))))
    rows = rows.select("id", "t", "w", "lines", ordered.alias("o"))
    starts = F.sort_array(F.transform(
        F.filter("o", lambda x, j: F.coalesce(
            (x["r"] == F.get("o", j + 1)["r"]) | (x["r"] == F.get("o", j - 1)["r"]),
            x["r"] == F.get("o", j + 1)["r"], x["r"] == F.get("o", j - 1)["r"], F.lit(False))),
        lambda x: x["i"],
    ))
    rows = rows.select("id", "t", "w", "lines", F.when(F.col("o").isNotNull(), starts).alias("s"))
    covered = F.aggregate(
        F.transform("s", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("s", j + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    n = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return rows.select(
        F.col("id").alias(id_col),
        n(F.size("w")).alias("n_words"),
        n(F.length(F.array_join("w", ""))).alias("word_chars"),
        n(F.regexp_count("t", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        n(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        n(covered).alias("n_repeat_words"),
        n(F.size("lines")).alias("n_lines"),
        n(F.size(F.filter("w", lambda word: word.isin(*STOP_WORDS)))).alias("n_stop_words"),
        n(F.regexp_count("t", F.lit("!"))).alias("n_exclamations"),
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and keep those that pass the base rules and every rule of the table.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated runs. ``failed_rule`` names the first rule broken.
    """
    measured = measure(docs, id_col, text_col)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = F.coalesce(*(F.when(~rule.passes(), rule.name) for rule in rules), F.lit(None).cast("string"))
    judged = measured.withColumn("base_failed", base).withColumn(
        "failed_rule", F.when(~F.col("base_failed"), broken)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
