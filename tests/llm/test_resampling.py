"""Resampling against a plain version that hashes every word and pair where it stands."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from carepulse.llm import resampling

DOCS = "doc_id bigint, text string, score string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(w.encode()) % 10_000 for w in (*words, *map(" ".join, zip(words, words[1:])))]


def plain(docs, target, percent, least):
    found = [(i, *features(text)) for i, text, _ in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: len(able) * percent // 100]):
        row[4] = place + 1
    return sorted(tuple(r[:5]) for r in rows)


def test_draw_matches_the_plain_version(spark, monkeypatch):
    pick = random.Random(8)
    vocabulary = ["The", "the", "éÉ", "x1", "STRASSE", "straße", "日本", *(f"w{i}" for i in range(300))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [pick.choice([" ", ", ", "\n"]).join(pick.choices(vocabulary, weights, k=pick.randrange(60))) for _ in range(150)]
    texts += [texts[0]] * 40 + [None, "", "...", "one", "word " * 30_000]
    docs = [(i, text, "a column of the same name") for i, text in enumerate(texts)]
    target = ["the w1 w2 w3", None, "straße 日本 x1"]
    expected = plain(docs, target, 25, 20)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(spark.createDataFrame(docs, DOCS), aims)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected
    monkeypatch.setattr(resampling, "MOST_WORDS", 3)  # nearly every word is a rare one
    assert sorted(map(tuple, resampling.resample(spark.createDataFrame(docs, DOCS), aims).collect())) == expected


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none.select("text")).count() == 0
    rows = resampling.resample(spark.createDataFrame([(None, "a b", ""), (None, "a b", "")], DOCS), none.select("text"), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2]


def test_every_word_and_pair_has_its_own_checksum():
    words = "a b a c b a ü".encode().split()
    expected = [crc32(w) % 10_000 for w in (*words, *(a + b" " + b for a, b in zip(words, words[1:])))]
    for known in ([], [b"a"], [b"a", b"b", b"c"]):
        assert resampling.Head(known).buckets(words).tolist() == expected
