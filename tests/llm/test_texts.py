"""Operators that label, score, format or tokenize texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm import bpe, chat, classlm, jobs, langid, quality, toxicity, urls
from conftest import assert_same_rows, sample

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  \t", "123 !!", "Don't we'll 12ab  x\n", "é" * 700, "a" * 5000, "日本語のテキスト 🙂🙂", " x  y",
       "<|endoftext|> ok", "ab " * 3000, "\x00\x01"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)


def test_tokens_equal_those_of_the_public_library(spark, vocabulary):
    pick = random.Random(5)
    texts = ODD + ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(160, 900), pick.randrange(0x3040, 0x9000)]))
                           for _ in range(200)) for _ in range(50)]
    with open(vocabulary, "rb") as file:
        plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(file.read()), special_tokens={})
    rows = bpe.decode(bpe.encode(frame(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert row.decoded == text and row.n_tokens == len(row.token_ids) // 4


def test_decoding_waits_for_cut_characters():
    tokens = {i: bytes([i]) for i in range(256)}
    assert "".join(bpe.decode_stream(([b] for b in "é🙂x".encode()), tokens)) == "é🙂x"


def test_languages_of_held_out_documents(spark):
    found = jobs.language_of_documents(spark, sample("sf0.01"))
    truth = spark.read.parquet(sample("sf0.01") + "/documents.parquet").select("doc_id", "lang").dropna()
    held_out = found.where("held_out AND lang_pred != 'und'").join(truth, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = langid.train(known)
    got = {r.doc_id: r for r in langid.identify(frame(spark, [*ODD, "the dog", "die Katzen"]), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und"] * 5
    assert (got[len(ODD)].lang_pred, got[len(ODD) + 1].lang_pred) == ("en", "de")
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = langid.identify(frame(spark, ["word"]), langid.train(known.limit(0)))
    assert empty.first().lang_pred == "und"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_number_signs_are_no_letters(spark):
    model = langid.train(spark.createDataFrame([("ein Haus", "de"), ("a house", "en")], "text string, lang string"))
    rows = langid.identify(spark.createDataFrame([(1, "½ ²"), (2, "x² Haus"), (3, "一")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred == "und" for r in sorted(rows)] == [True, False, False]


def test_quality_measures(spark):
    line = "one two three four five six seven eight nine ten\n"
    texts = [*ODD, line * 3, line + "x " + line, "# $ |\n" * 4, "a b c d e f g h " * 2, " \n \n"]
    got = {r.doc_id: r for r in quality.judge(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(text), text
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://bad.org/a", None), (2, "http://other.net/b", canonical("https://bad.org/a/")),
        (3, "http://third.net/c", '<meta http-equiv="refresh" content="0; url=http://other.net/b">'),
        (4, "http://good.org/x", canonical("http://bad.org/y")), (5, "http://fourth.net/", canonical("http://good.org/x")),
        (6, None, None), (7, "no address", ""), (8, "http://free.net", "<p>"), (8, "http://free.net", "<p>"), (9, "http://WWW.Bad.org?q", None),
    ]
    rules = [urls.UrlRule("block", "bad.org/"), urls.UrlRule("allow", "good.org/")]
    got = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    verdicts = {r.page_id: (r.verdict, r.decided_by) for r in got}
    assert len(got) == len(pages)
    assert verdicts[1] == ("block", "rule") and verdicts[2] == verdicts[3] == ("block", "alias")
    assert verdicts[4] == ("allow", "rule") and verdicts[5] == ("allow", "alias")
    assert verdicts[6] == verdicts[7] == verdicts[8] == ("allow", "default")
    assert {r.host for r in got if r.page_id == 9} == {"www.bad.org"}


def test_links_are_followed_from_the_page_that_declares_them(spark):
    # Pages made up for the test.
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://site.net/x/page", link.format("../es/y")), (2, "http://site.net/x/p?id=1", link.format("/es/z")), (3, "http://site.net/x/p?id=2", ""),
        (4, "https://other.net/a", link.format("//site.net/es/y")), (5, None, ""), (6, "no address", link.format("http://site.net/es/y")),
        (7, "http://site.net/b", link.format("mailto:x@site.net")), (8, "http://site.net/es2", link.format("?q")), (9, "http://site.net/c/d", link.format("./e")),
        (10, "http://free.org/", link.format("http://site.net/c/e#top")), (11, "http://far.org", link.format("http://site.net/es"))]
    rules = [urls.UrlRule("block", "site.net/es/")]
    got = {r.page_id: r.verdict for r in urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {page for page, verdict in got.items() if verdict == "block"} == {1, 2, 4}


def test_toxicity_learns_from_positives_and_unlabelled_texts(spark):
    # Made-up words stand for the toxic ones.
    pick = random.Random(8)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1500):
        toxic = i % 6 == 0
        rows.append((i, " ".join(pick.choices(plain, k=30) + pick.choices(["zorgle", "blickard", "vumptious"], k=3 * toxic)), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 2] + [(i, 1) for i, _, t in rows if t and i % 4 == 0] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == len(docs.collect())
    truth = {i: t for i, _, t in rows}
    right = [(r.toxicity >= 0.5) == truth[r.doc_id] for r in scored if r.text]
    assert sum(right) / len(right) > 0.97
    nothing = toxicity.train(docs.limit(0), labels)
    assert toxicity.score(docs, nothing).where("toxicity >= 0.5").count() == 0


def test_chat_texts_read_back_exactly(spark):
    # Made-up turns; some hold the template's own control strings.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_next|>", "<|n|>\n", "", None, "plain\n\n", "<<||>>"]
    rows = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(odd)] + [(2, 0, "a\n<|n|>", "x"), (2, 0, "a\n<|n|>", "x"), (3, None, None, None), (None, 1, "user", "y")]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).withColumn(
        "turns", chat.read_back(F.col("formatted"))).collect()
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got}
    assert back == {i: [(r or "", t or "") for c, _, r, t in rows if c == i] for i in (1, 2, 3, None)}


def test_class_model_counts_and_scores(spark):
    texts = ["The cat sat", "the dog sat", "a cat ran", None, "", "THE the"] * 5
    model, counts = classlm.train(frame(spark, texts), classes=3)
    tokens = [w for t in texts for w in (t or "").lower().split() + [None]]
    seen, total = Counter(tokens), len(tokens)
    fresh = ["the cat ran", "unseen dog", None, "Über the"]
    for row in classlm.score(frame(spark, fresh), model, counts).collect():
        words = (fresh[row.doc_id] or "").lower().split() + [None]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in seen for w in words))
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words), rel_tol=1e-9)
        assert row.score < 0 and math.isclose(row.perplexity, 10 ** (-row.score / row.n_tokens))
    both = frame(spark, texts + fresh)
    _, together = classlm.train_and_score(both, F.col("doc_id") < len(texts), classes=3)
    assert_same_rows(together.collect(), classlm.score(both, model, counts).collect())
    nothing, none = classlm.train(frame(spark, texts).limit(0))
    assert classlm.score(frame(spark, fresh), nothing, none).where("n_known = 0").count() == len(fresh)


def test_rare_words_join_the_class_of_words_used_alike(spark, monkeypatch):
    monkeypatch.setattr(classlm, "MOST_EXCHANGED", 20)
    monkeypatch.setattr(classlm, "MOST_SENT", 40)
    texts = [f"the {noun} will {verb}" for noun in ("cat", "dog") for verb in ("run", "sit")] * 50
    texts += [f"the noun{i} will verb{i}" for i in range(20)]
    model, counts = classlm.train(frame(spark, texts), classes=4)
    found = {r.item: (r["class"], r.n) for r in counts.collect()}
    assert {w: n for w, (_, n) in found.items()} == Counter(w for t in texts for w in t.split())
    assert {found[f"noun{i}"][0] for i in range(20)} == {found["cat"][0]} != {found["run"][0]}
    assert {found[f"verb{i}"][0] for i in range(20)} == {found["run"][0]}
    follows = Counter()
    for text in texts:
        path = [5, *(found[w][0] for w in text.split()), 5]
        follows.update(zip(path, path[1:]))
    assert {(a, b): n for (a, b), n in np.ndenumerate(model.follows) if n} == follows
    alike = {r.doc_id: r.score for r in classlm.score(frame(spark, ["the noun1 will verb2", "the verb2 will noun1"]), model, counts).collect()}
    assert alike[0] > alike[1] + 2


def test_class_model_beats_single_word_counts_on_held_out_texts(spark):
    sums = jobs.model_scores_of_documents(spark, sample("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_keeps_ids_and_tokenizes(spark, folder):
    docs = spark.read.parquet(sample(folder) + "/documents.parquet")
    out = corpus_pipeline.run(spark, sample(folder))
    assert 0 < out.count() < docs.count()
    assert out.join(docs, out.doc_id.eqNullSafe(docs.doc_id), "left_anti").count() == 0


def test_every_stage_takes_an_empty_table(spark):
    docs = spark.read.parquet(sample("sf0.001") + "/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sample("sf0.001")).count() == 0, name


def test_stages_keep_clashing_columns_and_rows_with_null_or_repeated_ids(spark, tmp_path):
    extra = ["toxicity", "hit", "kept", "n_bytes", "n_removed", "n_spans", "name", "doc", "print", "count", "fp", "row"]
    item = "one two three four five six seven eight nine ten"
    own = lambda n: " ".join(f"w{n}x{i}" for i in range(90))
    rows = [(None, own(1)), (None, own(2)), (None, own(2)), (None, f"{own(3)} {item}"), (4, own(4)), (4, own(5)), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *extra) for i, t in rows],
                                 ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *(f"{c} string" for c in extra)]))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(99, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        left[name] = sorted(((r.doc_id or 0, r.text or "") for r in found.collect()))
        assert all(tuple(r)[5:] == tuple(extra) for r in found.collect())
    every = sorted((i or 0, t or "") for i, t in rows)
    assert left["toxicity"] == every
    assert left["near copies"] == sorted(set(every))
    assert left["repeated passages"] == [r for r in every if r[1] != own(2)]
    assert left["benchmark contamination"] == [r for r in every if item not in r[1]]


def test_pipeline_cuts_a_repeated_passage_of_just_over_fifty_words(spark):
    passage = " ".join(f"w{i:03}" for i in range(51))
    texts = [f"{name} begins here. {passage} And {name} ends here." for name in ("A1", "B2", "C3")] + ["no passage in here"]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: "A1A1 ends here.", 1: "B2B2 ends here.", 2: "C3C3 ends here.", 3: texts[3]}
