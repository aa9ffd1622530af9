"""Operators that find copies, passages and benchmark phrases, each compared with a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from carepulse.llm import phrases, repeats, simhash, suffixes
from carepulse.llm.components import connected_components

WORDS = "the a river stone über größer niño cloud seven lamp under bridge walks slowly to market".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared, long_one = prose(1, 30), prose(2, 4000)
    return [
        (1, prose(3, 60) + " " + shared + " " + prose(4, 20)),
        (2, shared), (3, "é" + shared), (4, "è" + shared), (5, None), (6, ""), (7, "ab" * 150), (8, prose(5, 60)),
        (9, prose(5, 60)), (9, prose(5, 60)), (None, "x " + shared), (None, None), (10, long_one),
        (11, long_one[:9000] + "!" + long_one[9000:]), (12, "   \n\t "), (13, prose(6, 40)), (14, "one"), (15, "ONE"),
    ]


def frame(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, row string")


def removed_bytes(texts, length):
    """Per text the bytes left and the counts, by looking at every window."""
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        hit = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = True
        yield (bytes(b for b, h in zip(d, hit) if not h), len(d), int(hit.sum()), int((np.diff(hit.astype(int), prepend=0) == 1).sum()))


@pytest.mark.parametrize("held", [4_000_000, 50])
def test_every_repeated_passage_goes(spark, texts, held):
    found = repeats.drop_repeats(frame(spark, texts), length=60, held=held)
    got = sorted((r.doc_id or 0, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect())
    assert got == sorted((i or 0, *row) for (i, _), row in zip(texts, removed_bytes(texts, 60)))
    assert {"key", "n", "row"} < set(found.columns)


@pytest.mark.parametrize("phrase", ["-", "=-", "all rights reserved. "])
def test_passages_that_repeat_only_by_overlapping_themselves_go(spark, phrase):
    texts = [(1, prose(20, 1200).encode()[:3900].decode(errors="ignore") + (phrase * 450)[:450] + prose(21, 40))]
    found = repeats.drop_repeats(frame(spark, texts), length=400).first()
    assert (bytes(found.kept), found.n_bytes, found.n_removed, found.n_spans) == next(removed_bytes(texts, 400))
    assert found.n_removed >= 450


def test_cuts_inside_characters_leave_valid_text(spark, texts):
    left = repeats.drop_repeats(frame(spark, texts), length=60, whole_characters=True)
    assert all(bytes(r.kept).decode() is not None for r in left.select("kept").collect())


def test_passages_of_an_empty_table(spark, texts):
    assert repeats.drop_repeats(frame(spark, texts).limit(0)).count() == 0


def test_only_excerpts_that_share_a_key_are_sorted(monkeypatch):
    sorted_texts, sort = [], repeats.suffixes_down
    monkeypatch.setattr(repeats, "suffixes_down", lambda text, *rest: sorted_texts.append(bytes(text)) or sort(text, *rest))
    copied, alone, one, other = b"c" * 30, b"d" * 30, b"shared" * 5 + b"x", b"y" + b"shared" * 5
    found = [(1, 1, copied), (1, 2, copied), (2, 3, alone), (3, 4, one), (3, 5, other)]  # key, row, excerpt
    columns = [[key for key, _, _ in found], [row for _, row, _ in found], [0] * 5, [0] * 5, [text for _, _, text in found], [text for _, _, text in found]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "row", "twin", "first", "print", "excerpt"])
    spans = [tuple(r.values()) for out in repeats._shard_spans(30, 1000)(iter([batch])) for r in out.to_pylist()]
    assert sorted(spans) == [(1, 0, 0, 30), (2, 0, 0, 30), (4, 0, 0, 30), (5, 0, 1, 31)]
    assert sorted_texts == [one + repeats.END + other + repeats.END]


def test_prose_that_shares_only_short_phrases_is_not_cut_out():
    phrase = b"in the middle of the night "
    first, second = (b"".join(prose(seed + i, 20).encode() + phrase for i in range(40)) for seed in (100, 200))
    windows = [repeats.Windows(text, 400) for text in (first, second)]
    keys, times = np.unique(np.concatenate([w.key for w in windows]), return_counts=True)
    assert not (times > 1).any(), keys[times > 1]


@pytest.mark.parametrize("held", [10, 10_000])
def test_suffix_order_and_common_prefixes(tmp_path, held):
    pick = random.Random(held)
    for letters in ("ab", "abcdz", "a"):
        text = bytes(ord(pick.choice(letters)) for _ in range(400))
        rows = np.concatenate(list(suffixes.suffixes_down(np.frombuffer(text, np.uint8), 500, str(tmp_path), held)))
        order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
        assert rows[:, 0].tolist() == order
        for (a, _), (b, common) in zip(rows[:-1].tolist(), rows[1:].tolist()):
            same = next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1]), 0)
            assert common == same


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark, texts):
    texts = texts + [(100 + i, prose(7, 900) + " " + WORDS[i]) for i in range(15)] + [(90, prose(7, 900))]
    prints = [plain_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, p, least[g]) for (i, _), p, g in zip(texts, prints, group))
    got = simhash.near_duplicates(frame(spark, texts)).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == expected
    kept = simhash.keep_one(frame(spark, texts)).collect()
    assert Counter(r.doc_id for r in kept) == Counter(least.values())


def test_close_fingerprints_share_an_anchor(spark):
    pick = random.Random(4)
    pairs = []
    for _ in range(300):
        a = pick.getrandbits(64)
        b = a ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64))
        pairs.append(tuple(x - 2**64 if x >= 2**63 else x for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a long, b long").select(
        F.size(F.array_intersect(simhash.anchors("a"), simhash.anchors("b"))).alias("shared"))
    assert rows.where("shared = 0").count() == 0


def test_links_count_the_top_bit_like_any_other():
    for others in range(4):
        for places in combinations(range(63), others):
            other = sum(1 << i for i in places) - 2**63
            links = simhash._spanning_links(np.array([other, 0], np.int64), 2)
            assert links == ([{"a": other, "b": 0}] if others < 2 else []), places


def test_more_bits_than_the_anchors_cover_are_refused(spark, texts):
    with pytest.raises(ValueError):
        simhash.near_duplicates(frame(spark, texts), max_bits=3)


def test_components_of_a_chain_a_hub_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (None, 3), (2, 1), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(200)}


def words_of(text):
    return [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def test_benchmark_phrases_match_a_scan_of_all_windows(spark, texts):
    items = [("q1", prose(1, 30)), ("q2", "One"), ("q3", "absent words"), ("q4", None), ("q5", ""), (None, "ab" * 150),
             ("q1b", prose(1, 30).upper().replace("Ü", "ü").replace("Ö", "ö").replace("Ñ", "ñ").replace("SS", "ß")),
             ("q6", "again and again and again"), ("q6", "again and again and again")]
    texts = texts + [(20, "again and again and again and again"), (21, "One, one; ONE? two")]
    expected = []
    for i, text in texts:
        words, hit, found = words_of(text), set(), set()
        for item, other in items:
            w = words_of(other)
            for window in {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found |= {item} - {None}
        expected.append((i or 0, len(words), len(hit), sorted(found)))
    got = phrases.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)


def test_proximity_search(spark):
    docs = spark.createDataFrame([(1, "red x x blue"), (2, "red x x x x blue"), (3, "blue red")], "doc_id long, text string")
    terms = spark.createDataFrame([("red",), ("blue",)], "word string").select("word", F.xxhash64("word").alias("term"))
    query = spark.createDataFrame([(["red", "blue"],)], "query array<string>")
    found = phrases.near(phrases.build_index(docs, terms), query, terms, distance=3)
    assert sorted(r.id for r in found.collect()) == [1, 3]
