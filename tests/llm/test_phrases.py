"""Collocations against a count of every phrase in plain Python, on invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gatewatch.llm import phrases
from gatewatch.llm.phrase_trie import PhraseTrie

SCHEMA = "doc_id long, text string, lang string, phrase string, rank int, a int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * found[p[i:i + size]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts(count):
    rng = random.Random(count)
    words = ["new", "York", "city", "ß", "été", "of", "the", "x\x0e", "a" * 400, "NEW"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "; \t"]) for _ in range(rng.randint(1, 60))),
             rng.choice(["en", "en", "en\nx", None])) for i in range(count)]
    return [*rows, *rows[:5], (None, "new york", "en"), (1, None, "en"), (2, "", None), (3, " \t.\n", "zz")]


@pytest.mark.parametrize("least,best,trie", [(3, 2000, 1 << 24), (20, 7, 200)])
def test_every_phrase_is_counted(spark, monkeypatch, least, best, trie):
    monkeypatch.setattr(phrases, "TRIE_BYTES", trie)  # the small one makes several tries
    rows = texts(120)
    docs = spark.createDataFrame([(*r, "z", 1, 2) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=least, best=best).collect())
    assert got == brute_force(rows, least, best) and got


def test_crowded_sieve_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SIEVE_BOUNDS", (8, 64))
    rows = texts(60)
    docs = spark.createDataFrame([(*r, "z", 1, 2) for r in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=4).collect()) == brute_force(rows, 4, 2000)


def test_very_long_text_across_slices(spark):
    text = "gate seven opens " * 400_000
    docs = spark.createDataFrame([(1, text, "en", "", 0, 0)], SCHEMA)
    got = {r.phrase: r.a for r in phrases.collocations(docs).collect()}
    assert got["gate seven opens gate"] == 399_999 and got["opens gate seven opens"] == 399_999


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_finds_only_whole_phrases():
    trie = PhraseTrie(["a", "a", "b", "a"], ["on", "on the way", "the", "o"])
    buffer = np.frombuffer(b"on the way\none on\n", np.uint8)
    at = np.array([0, 3, 7, 11, 15])
    assert sorted(trie.find(buffer, at, np.full(5, trie.starts["a"]))) == [0, 0, 1]
    assert sorted(trie.find(buffer, at, np.full(5, trie.starts["b"]))) == [2]
    assert len(trie.find(buffer, at, np.full(5, -1))) == 0


def test_tables_sent_do_not_grow_with_the_number_of_small_files(spark):
    docs = spark.range(0, 400, 1, 200).selectExpr("id doc_id", "repeat('gate seven opens ', 1000) text", "'en' lang")
    size, table = 400 * 17_000, 1 << 20
    large = phrases.in_large_tasks(docs, size, table)
    assert large.rdd.getNumPartitions() == 3 and 3 * table * phrases.READ_PER_BYTE <= size
    assert large.count() == 400
    assert phrases.in_large_tasks(docs, 100 * size, table).rdd.getNumPartitions() == 200


def test_phrases_are_counted_in_few_tasks(spark, monkeypatch):
    tasks, count = [], phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, found: tasks.append(docs.rdd.getNumPartitions()) or count(docs, found))
    docs = spark.range(0, 400, 1, 200).selectExpr("id doc_id", "repeat('gate seven opens ', 1000) text", "'en' lang")
    got = {r.phrase: r.f for r in phrases.frequent_phrases(docs)[0].collect()}
    assert got["seven opens gate"] == 400 * 999 and tasks == [12]
