"""Phrase counts and rankings against a plain count, on invented texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skillpulse.llm import phrases

# invented texts: odd white space, signs between words, other scripts, one very long piece
TEXTS = [
    *[("en", "New York is big. New York\tis  old; new york")] * 6, *[("de", "new york ist gross")] * 5, (None, "New York, New York"), ("en", None), ("en", " \t\n"),
    ("fr", "a a a a a a a a a a"), ("fr", "été à Paris ! été à Paris"), ("en", "of the " * 4000 + ". new york"), ("und", "new york"),
]


def counted(rows, longest):
    counts, totals = Counter(), Counter()
    for language, text in rows:
        language = language or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[language] += len(words)
            counts.update((language, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def ranked(rows, least, most, longest=5):
    counts, totals = counted(rows, longest)
    frequent = {k: v for k, v in counts.items() if len(k) > 2 and v >= least}
    covered = {(k[0], *k[i:j]) for k, v in frequent.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
               if j - i < len(k) - 1 and v >= frequent[(k[0], *k[i:j])]}
    lists = defaultdict(list)
    for key in frequent.keys() - covered:
        language, *words = key
        a, n = counts[key], totals[language]
        score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for k in range(1, len(words))
                                    for l, r in [(counts[(language, *words[:k])], counts[(language, *words[k:])])])
        lists[language].append((-score, -a, " ".join(words).encode(), left, right, n))
    return {(language, i + 1, p.decode(), -a, l, r, n, -score)
            for language, found in lists.items() for i, (score, a, p, l, r, n) in enumerate(sorted(found)[:most])}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*t, 1, "clash") for t in TEXTS], "lang string, text string, n int, phrase string").repartition(3)


@pytest.mark.parametrize("least,most", [(2, 2000), (5, 3)])
def test_collocations_equal_a_plain_count(docs, least, most):
    found = phrases.collocations(phrases.count_phrases(docs, least=least), most=most).collect()
    assert {tuple(r) for r in found} == ranked(TEXTS, least, most) and len(found) > 3


def test_counts_survive_equal_fingerprints_and_small_blocks(spark, docs, monkeypatch):
    counts, totals = counted(TEXTS, 3)
    want = {(k[0], " ".join(k[1:]), v) for k, v in counts.items() if v >= 5} | {(k, "", v) for k, v in totals.items()}
    texts = list(TEXTS)
    # fingerprints cut down to one of four, so most words share theirs with others
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    salts = np.ones(1, np.uint64)
    for _, text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        pieces = list(phrases._blocks(data, np.array([0, data.size]))) if data.size else []
        assert b"".join(x.tobytes() for x, _, _ in pieces) == data.tobytes()
        found = Counter()
        for block, heads, rows in pieces:
            words = phrases.split_words(block, heads, np.zeros(1, np.int64), salts)
            if words.starts.size:
                same = phrases.first_equals(words.hashes % np.uint64(4), words.equal_words)
                spelled = phrases._spelled(words, same, 1).to_pylist()
                assert spelled == phrases._spelled(words, np.arange(same.size), 1).to_pylist()
                found.update(spelled)
        assert found == Counter({k[1]: v for k, v in counted([("x", text)], 1)[0].items()})
    got = phrases.count_phrases(docs, longest=3, least=5).collect()
    assert {(r["lang"], r["phrase"], r["n"]) for r in got} == {w for w in want if w[1] or w[2]}


def test_no_texts_no_phrases(docs):
    assert phrases.collocations(phrases.count_phrases(docs.limit(0))).count() == 0


def test_each_phrase_is_spelled_at_its_home_only(spark, monkeypatch):
    # invented texts, all different, that share their phrases; every partition holds every phrase
    rows = [("en", f"one two three four five. w{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(16)
    spelled = []
    spell = phrases._spell
    monkeypatch.setattr(phrases, "_spell", lambda *a: spelled.append(spell(*a)) or spelled[-1])
    found = phrases.count_phrases(docs, least=400).where("size > 0").collect()
    assert {(r["phrase"], r["n"]) for r in found} == {(" ".join(k[1:]), n) for k, n in counted(rows, 5)[0].items() if n >= 400}
    assert len(found) == 15 and spelled[0].where("size > 0").count() <= 2 * len(found)


@pytest.mark.parametrize("words", range(1, 6))
def test_fewer_words_than_the_longest_phrase(spark, words):
    text = " ".join("abcde"[:words])
    found = phrases.count_phrases(spark.createDataFrame([("en", text)], "lang string, text string").coalesce(1), least=1).where("size > 0").collect()
    assert {(r["phrase"], r["n"]) for r in found} == {(" ".join(k[1:]), n) for k, n in counted([("en", text)], 5)[0].items()}
