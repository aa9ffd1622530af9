"""Benchmark decontamination with a distributed positional inverted index.

The index stores where each benchmark term stands in the corpus. A phrase is
looked up from its rarest terms: their position lists, each shifted by the
term's place in the phrase, must meet in one start. Only expressions and joins
are used, so all of it runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import work_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words after lower-casing A-Z; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``term``, ``id``, ``print``, ``pos`` of the given ``terms`` (``word``, ``term``), stored in the shared folder.

    ``id`` and ``print`` (a hash of the text) name a row, so that rows which
    share an id by mistake stay apart; equal rows have equal hits anyway.
    """
    tokens = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                         F.posexplode(words_of(F.col(text_col))).alias("pos", "word"))
    path = work_dir(docs.sparkSession, "postings")
    tokens.join(terms, "word").select("term", "id", "print", "pos").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def windows(items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct word windows of all items as ``phrase`` (an array); a shorter item is one window."""
    words = items.select(words_of(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - length, F.lit(0))
    return words.select(F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, length))).alias("phrase")).distinct()


def phrase_starts(index: DataFrame, phrases: DataFrame, terms: DataFrame, probes: int = 2) -> DataFrame:
    """Starts (``id``, ``print``, ``start``, ``phrase``) where the rarest ``probes`` terms stand as in the phrase."""
    counts = terms.join(index.groupBy("term").count(), "term")
    placed = phrases.select("phrase", F.posexplode("phrase").alias("at", "word")).join(counts, "word")
    ranked = placed.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("count", "at", "term"))).alias("t")).where(
        F.size("t") == F.size("phrase"))
    probe = lambda k: F.get("t", F.lit(k))
    first = ranked.select("phrase", "t", probe(0)["term"].alias("term"), probe(0)["at"].alias("at"))
    found = index.join(first, "term").select("id", "print", "phrase", "t", (F.col("pos") - F.col("at")).alias("start"))
    for k in range(1, probes):
        wanted = ranked.select(probe(k)["term"].alias("term")).distinct()
        shifted = index.join(wanted, "term", "left_semi").select("id", "print", "pos", "term")
        more = found.where(F.size("t") > k).select(
            "*", probe(k)["term"].alias("term"), (F.col("start") + probe(k)["at"]).alias("pos"))
        met = more.withColumn("i", F.col("id")).drop("id").join(
            shifted, F.col("i").eqNullSafe(F.col("id")) & (more["print"] == shifted["print"])
            & (more["pos"] == shifted["pos"]) & (more["term"] == shifted["term"]))
        found = met.select("id", more["print"], "phrase", "t", "start").unionByName(found.where(F.size("t") <= k))
    return found.where("start >= 0").select("id", "print", "start", "phrase")


def near(index: DataFrame, queries: DataFrame, terms: DataFrame, distance: int) -> DataFrame:
    """Proximity matches: rows where all words of a query (``query``, an array) stand within ``distance`` words.

    Starts from each query's rarest word and returns ``query``, ``id``,
    ``print`` and ``pos``, that word's positions with every other word near.
    """
    counts = terms.join(index.groupBy("term").count(), "term")
    words = queries.select("query", F.explode(F.array_distinct("query")).alias("word")).join(counts, "word")
    ranked = words.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("count", "term"))).alias("t")).where(
        F.size("t") == F.size(F.array_distinct("query")))
    seeds = index.join(ranked.select("query", "t", F.get("t", F.lit(0))["term"].alias("term")), "term").select(
        "query", F.col("id").alias("i"), F.col("print").alias("p"), F.col("pos").alias("seed"),
        F.explode("t").alias("other"), F.size("t").alias("n"))
    met = seeds.join(index, F.col("i").eqNullSafe(F.col("id")) & (F.col("p") == F.col("print"))
                     & (F.col("other.term") == F.col("term")) & (F.abs(F.col("pos") - F.col("seed")) <= distance))
    return met.groupBy("query", "id", "print", "seed", "n").agg(F.count_distinct("term").alias("m")).where(
        "m = n").select("query", "id", "print", F.col("seed").alias("pos"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """Words of each document that stand inside a word window of a benchmark item.

    Returns the id, ``n_words``, ``n_hit`` and ``items`` (ids of the items
    found, as sorted strings), one row per input row. Null texts have no words;
    null item texts match nothing, an item without an id counts but is not
    listed. Every start found in the index is checked word by word.
    """
    phrases = windows(items, length, item_col)
    terms = phrases.select(F.explode("phrase").alias("word")).distinct().select("word", F.xxhash64("word").alias("term"))
    path = work_dir(docs.sparkSession, "phrases")
    phrases.write.parquet(f"{path}/phrases")
    terms.write.parquet(f"{path}/terms")
    phrases, terms = (docs.sparkSession.read.parquet(f"{path}/{x}") for x in ("phrases", "terms"))
    index = build_index(docs, terms, id_col, text_col)
    starts = phrase_starts(index, phrases, terms).distinct().groupBy("id", "print").agg(
        F.collect_list(F.struct("start", "phrase")).alias("starts"))

    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("doc_print"), F.col(text_col).alias("t"))
    joined = rows.join(starts, F.col("doc").eqNullSafe(F.col("id")) & (F.col("doc_print") == F.col("print")), "left")
    read = joined.select("doc", "starts", F.coalesce(F.size(F.regexp_extract_all("t", F.lit(ANY_CASE_WORD), F.lit(0))), F.lit(0)).alias("n"),
                         F.when(F.col("starts").isNotNull(), words_of(F.col("t"))).alias("w"))
    exact = read.select("doc", "n", F.sort_array(F.get(F.transform(
        F.array("w"),  # a name for the words inside the filter, so that they are split once for all starts
        lambda w: F.filter("starts", lambda s: F.slice(w, s["start"] + 1, F.size(s["phrase"])) == s["phrase"]),
    ), F.lit(0))).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["end"], hit["start"] + F.size(hit["phrase"])).alias("end"),
            (done["n"] + F.greatest(F.lit(0), hit["start"] + F.size(hit["phrase"]) - F.greatest(done["end"], hit["start"]))).alias("n")),
        lambda done: done["n"])
    owners = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all")).where(
        F.size("all") > 0)
    owners = owners.select("item", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("all") - length, F.lit(0))), lambda i: F.slice("all", i + 1, length))).alias("phrase"))
    owners = owners.groupBy("phrase").agg(F.collect_set("item").alias("found"))
    counted = exact.select("doc", "n", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                           F.array_distinct(F.transform("hits", lambda h: h["phrase"])).alias("phrases"))
    path = work_dir(docs.sparkSession, "hits")
    counted.select("*", F.monotonically_increasing_id().alias("row")).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    named = counted.select("row", F.explode("phrases").alias("phrase")).join(owners, "phrase").select(
        "row", F.explode("found").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return counted.join(named, "row", "left").select(
        F.col("doc").alias(id_col), F.col("n").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
