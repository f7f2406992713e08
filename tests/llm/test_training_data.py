"""Benchmark leaks, packing, languages and the whole pipeline on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from fareflow.llm import decontaminate, language, packing

# Common words of four languages; the texts made from them have no meaning.
WORDS = {
    "en": "the and that with from they which there would their about other after first people",
    "de": "der und nicht eine sich auch werden nach einem über können zwischen wurde jahre schon",
    "fr": "les des dans pour qui une avec plus cette être aussi leurs entre années toujours",
    "es": "los las para con una por pero como más este sobre también entre años siempre",
}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw: random.Random, lang: str, words: int) -> str:
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(words))


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_brute_force(spark):
    draw = random.Random(3)
    items = [(i, sentence(draw, "en", n)) for i, n in enumerate([3, 5, 6, 9, 16, 17, 40, 90])]
    items += [(90, None), (91, ""), (92, items[4][1])]
    texts = [None, "", items[0][1], *[t for _, t in items[1:8]]]
    for _, item in items[1:8]:
        words = item.split()
        for changed in (1, 2, len(words) // 5):
            words[draw.randrange(len(words))] = f"word{changed}"
            texts.append(f"{sentence(draw, 'de', 700)} {' '.join(words).title()}, {sentence(draw, 'fr', 9)}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i): len(shingles(t) & shingles(item)) / len(shingles(item))
            for d, t in enumerate(texts) for i, item in items if shingles(item)}
    want = {pair: share for pair, share in want.items() if share >= 0.8}
    for block_items in (4, 100):
        found = decontaminate.find_leaks(documents, tests, block_items=block_items).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in found} == pytest.approx(want)
        assert len(found) == len(want)
    kept = {r.doc_id for r in decontaminate.remove_leaked(documents, tests).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in want}


def test_bucket_limits_have_the_least_padding():
    draw = np.random.default_rng(5)
    for buckets in (1, 2, 3, 20):
        lengths = np.sort(draw.choice(60, 9, replace=False))
        counts = draw.integers(1, 9, 9)
        limits, padding = packing.bucket_limits(lengths, counts, lengths * counts, buckets)

        def padded(chosen):
            edges = np.array([*chosen, lengths[-1]])
            return int(((edges[np.searchsorted(edges, lengths)] - lengths) * counts).sum())

        best = min(padded(c) for k in range(min(buckets, 9)) for c in combinations(lengths[:-1], k))
        assert padding == best == padded(limits[:-1])
        assert len(limits) <= buckets and limits[-1] == lengths[-1]


def test_limits_tell_close_lengths_apart(spark):
    documents = spark.createDataFrame([(1000,)] * 100 + [(1003,)], "n long")
    packed = packing.pack_batches(documents, tokens=documents.n, buckets=2).select("n", "packing.*")
    assert {(r.n, r.padded_tokens) for r in packed.collect()} == {(1000, 1000), (1003, 1003)}


def test_batches_fit_the_budget(spark):
    lengths = [None, 0, 0, 5000, *range(1, 400), *[70] * 300]
    rows = [(i, None if n is None else "x" * n, i) for i, n in enumerate(lengths)] + [(3, "x" * 5000, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, count long").repartition(4)
    packed = packing.pack_batches(documents, buckets=5, token_budget=1000, chunk_rows=50)
    assert packed.columns == ["doc_id", "text", "count", "packing"]
    got = packed.select("doc_id", "packing.*").collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    batches = {}
    for r in got:
        assert r.n_tokens == (lengths[r.doc_id] or 0) <= r.padded_tokens
        batches.setdefault((r.bucket, r.padded_tokens), {}).setdefault(r.batch, []).append(r)
    assert len(batches) <= 5
    for (_, padded), numbered in batches.items():
        size = max(1, 1000 // padded)
        assert sorted(numbered) == list(range(len(numbered)))
        assert all(len(numbered[b]) == size for b in range(len(numbered) - 1))
        assert len(numbered[len(numbered) - 1]) <= size


def test_languages_of_unseen_texts(spark):
    draw = random.Random(7)
    learnt = [(i, sentence(draw, lang, 60), lang) for i, lang in enumerate(list(WORDS) * 20)]
    unseen = [(i, sentence(draw, lang, 25), lang) for i, lang in enumerate(list(WORDS) * 10)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 !?", None),
           (103, f"{sentence(draw, 'en', 40)}. {sentence(draw, 'de', 25)}.", None)]
    schema = "doc_id long, text string, lang string"
    model = language.fit_languages(spark.createDataFrame(learnt + odd[:3], schema))
    found = {r.doc_id: r.language_mixture for r in language.with_language(
        spark.createDataFrame(unseen + odd, schema), model).collect()}
    right = sum(found[i].language == lang for i, _, lang in unseen)
    assert right >= 0.95 * len(unseen)
    for i in (100, 101, 102):
        assert (found[i].language, found[i].score, found[i].languages) == ("und", 0, [])
    assert found[103].languages == ["en", "de"]
    assert found[103].score == pytest.approx(40 / 65, abs=0.1)


def test_pipeline_applies_every_stage(spark, tmp_path):
    draw = random.Random(11)
    texts = [sentence(draw, lang, 80) for lang in list(WORDS) * 6]
    item = " ".join(f"{w}{i}" for i, w in enumerate(WORDS["en"].split()))
    # A made-up credential.
    secret = f"{sentence(draw, 'en', 60)} password: kept4hidden9words {sentence(draw, 'en', 30)}"
    rows = [(i, t, list(WORDS)[i % 4], "s", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[5], None, "s", None), (51, texts[6], "fr", None, 1), (52, texts[6], "fr", None, 1),
             (60, None, None, None, None), (61, "", "en", "s", 0), (62, "123 456", "en", "s", 7),
             (70, f"{sentence(draw, 'de', 90)} {item} {sentence(draw, 'de', 9)}", "de", "s", 9),
             (80, secret, None, "s", len(secret)), (80, secret, None, "s", len(secret))]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == ["doc_id", "text", "lang", "source", "n_chars", "packing"]
    got = packed.collect()
    assert sorted(r.doc_id for r in got) == [*range(len(texts)), 80]
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].text == t for i, t in enumerate(texts))
    masked = by_id[80]
    assert "kept4hidden9words" not in masked.text and "[secret]" in masked.text
    assert (masked.lang, masked.n_chars) == ("en", len(masked.text))
    assert masked.packing.n_tokens == len(masked.text.encode())
