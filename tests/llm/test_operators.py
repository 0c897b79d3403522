"""Corpus operators on small invented texts, with null, empty, repeated and clashing rows, and on empty tables."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatewatch.llm import (decontaminate, language, line_dedup, mixing, neighbours, neural_lm, sharding, shingle_join,
                           surrogates, toxicity)
from gatewatch.llm.linking import components
from gatewatch.llm.texts import shingles, words

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, row int, component int"
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "a"), (903, "a"), (None, "lone text without an id"), (904, "12 - 34 !")]


def table(spark, rows, lang="en"):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s" if t else None, "x", "y", 1, 2) for i, t in rows], SCHEMA)


def prose(seed, n, letters="abcdefg"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = collections.Counter(r.component for r in components(links.repartition(8)).collect())
    assert got == {0: 41, 100: 2}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_shingle_groups_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    rows = list(ODD)
    for i in range(60):
        words = prose(i // 6, 10 + 15 * (i // 6)).split()
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        rows.append((i, " ".join(words)))
    sets = []
    for _, text in rows:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = collections.Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
    docs = table(spark, rows)
    assert collections.Counter(tuple(r) for r in shingle_join.shingle_groups(docs, size, percent).collect()) == want
    kept = shingle_join.one_per_group(docs, size, percent)
    assert kept.columns == docs.columns
    wordless = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + wordless


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_with_common_shingles_share_a_key(percent):
    rng = np.random.default_rng(percent)
    common = np.sort(rng.integers(0, 2**64, 40, np.uint64))
    edges, parts = shingle_join._classes(percent)
    for turn in range(20_000):
        n = int(rng.integers(4, 60))
        own = np.concatenate([rng.choice(common, min(n // 2, 40), replace=False), rng.integers(0, 2**64, n - n // 2, np.uint64)])
        # Leave out and add as many shingles as the similarity allows.
        gone = int(rng.integers(0, n * (100 - percent) // 100 + 1))
        more = (100 * (n - gone) - percent * n) // percent
        other = np.concatenate([rng.permutation(own)[gone:], rng.integers(0, 2**64, more, np.uint64)])
        own, other = np.unique(own), np.unique(other)
        if len(own) != len(other) or (own != other).any():
            assert 100 * len(np.intersect1d(own, other)) >= percent * len(np.union1d(own, other))
            assert np.isin(*(shingle_join._postings(x, common, percent, edges, parts) for x in (own, other))).any()


def test_common_shingles_are_counted_in_all_documents(spark):
    # Words 0 to 29 are in 2, 3, ... 31 of 6,000 documents, twice in each; those in 16 or more are common, one in 400.
    texts = [" ".join(f"w{k} w{k}" for k in range(30) if i % 200 == k and i // 200 < k + 2) + f" own{i}" for i in range(6000)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(5)
    hashes, _ = words(pa.array([f"w{k}" for k in range(30)]))
    want, _ = shingles(hashes, np.arange(31), 1)
    in_documents = [sum(f"w{k}" in t.split() for t in texts) for k in range(30)]
    assert sorted(in_documents)[::29] == [2, 30]
    assert shingle_join._common(docs, 1).tolist() == sorted(h for h, n in zip(want.tolist(), in_documents, strict=True) if n >= 16)


def test_language_of_unseen_texts(spark):
    train = table(spark, [(i, prose(i, 80, "abcdeo")) for i in range(30)], "xx").union(table(spark, [(i, prose(i, 80, "stuvio")) for i in range(30)], "yy"))
    profiles = language.learn_profiles(train)
    docs = table(spark, [(1, prose(77, 30, "abcdeo")), (2, prose(78, 30, "stuvio").upper()), (3, "何の文字"), *ODD])
    got = by_id(language.identify(docs, profiles))
    assert (got[1].lang_pred, got[2].lang_pred) == ("xx", "yy")
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902, 904))
    kept = language.in_known_language(docs, profiles)
    assert kept.columns == docs.columns and {1, 2} <= set(by_id(kept)) and not {3, 900, 904} & set(by_id(kept))
    none = language.learn_profiles(train.limit(0))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    assert set(by_id(language.in_known_language(docs, none))) == {1, 2, 3, 903, None}


def test_rare_languages_are_learned(spark):
    rows = [(i, prose(i, 40), f"rare{i}") for i in range(40)] + [(100 + i, prose(100 + i // 30, 40), f"copied{i // 30}") for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language.learn_profiles(labelled).languages) == {lang for _, _, lang in rows}


def test_unlearned_language_in_the_same_script(spark):
    def text(seed, n, syllables):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))

    # Invented languages that share letters but not syllables.
    first, second, other = ["ka", "to", "min", "sel", "ru"], ["est", "ola", "irk", "um", "an"], ["nak", "ots", "les", "ur", "mi"]
    train = table(spark, [(i, text(i, 60, first)) for i in range(150)], "xx").union(table(spark, [(i, text(i, 60, second)) for i in range(150)], "yy"))
    profiles = language.learn_profiles(train)
    docs = table(spark, [(1, text(901, 60, first)), (2, text(902, 4, second)), (3, text(903, 60, other)), (4, prose(904, 60, "aeiklmnorstu"))])
    assert all(r.displacement < 0.95 for r in language.identify(docs, profiles).collect())
    assert set(by_id(language.in_known_language(docs, profiles))) == {1, 2}


def test_benchmark_items_are_found_where_they_stand(spark):
    items = [prose(i, 15 + i) for i in range(12)] + ["two words"]
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, " ")], "item_id long, text string")
    clean = [(i, prose(1000 + i, 200)) for i in range(20)]
    dirty = [(100 + i, f"{prose(2000 + i, i)} {item.upper()} {prose(3000 + i, 40)}") for i, item in enumerate(items)]
    edited = items[11].split()
    edited[0] = "changed"
    docs = table(spark, clean + dirty + [(200, " ".join(edited))] + ODD)
    got = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert set(got) == {(100 + i, i) for i in range(13)} | {(200, 11)}
    assert all(got[100 + i, i].first_word == i and got[100 + i, i].n_words == len(items[i].split()) for i in range(13))
    kept = decontaminate.without_benchmark(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 14
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_benchmark_items_are_found_in_shorter_documents(spark):
    item = prose(1, 40).split()
    bench = spark.createDataFrame([(1, " ".join(item)), (2, prose(2, 60))], "item_id long, text string")
    docs = table(spark, [(1, " ".join(item[:-1])), (2, " ".join(item[2:])), (3, " ".join(item[:30])), *ODD])
    got = {r.doc_id: (r.item_id, r.first_word, r.n_words, r.similarity) for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert got == {1: (1, 0, 39, 35 / 36), 2: (1, 0, 38, 34 / 36)}
    assert not {1, 2} & set(by_id(decontaminate.without_benchmark(docs, bench)))


def test_mixture_meets_its_targets(spark):
    cells = spark.createDataFrame([("a", "x", 500), ("a", "y", 100), (None, "x", 300), (None, "y", 100)], "source string, lang string, tokens long")
    half = {"source": spark.createDataFrame([("a", 0.5), (None, 0.5)], "value string, share double"),
            "lang": spark.createDataFrame([("x", 0.7), ("y", 0.3)], "value string, share double")}
    got = mixing.rake(cells, half).collect()
    for by, value, share in (("source", "a", 0.5), ("source", None, 0.5), ("lang", "x", 0.7), ("lang", "y", 0.3)):
        assert sum(r.weight for r in got if r[by] == value) == pytest.approx(share, rel=0.01)


def test_topics_are_the_means_of_all_documents(spark):
    topics = [prose(k, 12).split() for k in range(mixing.TOPICS)]
    rng = random.Random(5)
    texts = [" ".join(rng.choices(topics[i % len(topics)], k=9)) for i in range(12_000)]
    centres = mixing.learn_topics(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string"))
    v = mixing._vectors(*words(pa.array(texts)))
    near = (v @ centres.T).argmax(1)
    assert len(centres) == mixing.TOPICS
    for k in set(near.tolist()):
        mean = v[near == k].sum(0)
        assert np.abs(mean / np.linalg.norm(mean) - centres[k]).max() < 1e-3


def test_mixture_of_odd_rows(spark):
    docs = table(spark, [(i, prose(i, 50)) for i in range(100)] + ODD)
    got = mixing.mixture(docs).collect()
    assert len(got) == docs.count() and not any(r.kept for r in got if r.doc_id in (900, 901, 902))
    tokens = sum(r.tokens for r in got)
    assert sum(r.tokens * r.probability for r in got) == pytest.approx(0.7 * tokens, rel=0.05)


def test_shards_keep_to_their_limit(spark):
    docs = table(spark, [(i, "x" * (i % 90)) for i in range(400)] + [(7, "y" * 300)] * 40 + [(8, "z" * 5000)] + [(9, "w" * 1200)] * 40 + [(10, "v" * 3000)] * 3 + ODD)
    got = sharding.shard(docs.repartition(7), 2000)
    assert got.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert collections.Counter((r.doc_id, r.text) for r in got.collect()) == collections.Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = got.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + sharding.ROW_BYTES).alias("b"), F.count("*").alias("n"))
    assert all(r.b <= 2000 or r.n == 1 for r in sizes.collect())
    assert {r.n for r in got.where("doc_id = 7 AND shard LIKE '%.%'").groupBy("shard").agg(F.count("*").alias("n")).collect()} == {6, 4}
    bits = [s for s in (r.shard[1:] for r in got.select("shard").distinct().collect()) if "." not in s]
    assert not any(a != b and b.startswith(a) for a in bits for b in bits)
    assert sharding.shard(docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    line = prose(1, 30)
    near = line[:60] + "q" + line[61:]
    docs = table(spark, [(1, f"{prose(2, 20)}\n{line}\nshort"), (2, f"{near}\nshort\n{prose(3, 20)}"), (3, f"{prose(4, 20)}\n{line}"), *ODD])
    got = by_id(line_dedup.repeated_lines(docs))
    assert (got[1].repeated, got[2].repeated, got[3].repeated) == ([], [0, 1], [1]) and got[900].n_lines == 1
    assert by_id(line_dedup.without_repeated_lines(docs))[3].text == prose(4, 20)


def test_repeated_short_lines(spark):
    docs = table(spark, [(1, "All rights reserved.\n\n}\n \nChapter one"), (2, "}\n\nALL rights reserved.\n \nChapter two"), (3, "{\n\n}"), *ODD])
    got = by_id(line_dedup.repeated_lines(docs))
    assert [got[i].repeated for i in (1, 2, 3, 901, 903)] == [[], [0, 2], [2], [], []]
    assert by_id(line_dedup.without_repeated_lines(docs))[2].text == "\n \nChapter two"


def test_model_scores_are_normalised_and_counts_exact(spark):
    docs = table(spark, [(i, prose(i % 7, 40) + " " + prose(i, 5)) for i in range(60)] + ODD)
    got = by_id(neural_lm.language_scores(docs, docs.where("doc_id < 50")))
    counts = collections.Counter(w for i in range(50) for w in (prose(i % 7, 40) + " " + prose(i, 5)).split() + ["\n"])
    n, v = sum(counts.values()), len(counts)
    words = (prose(55 % 7, 40) + " " + prose(55, 5)).split() + ["\n"]
    assert (got[55].n_tokens, got[55].n_known, got[55].train_tokens) == (46, sum(w in counts for w in words), n)
    assert got[55].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert got[900].n_tokens == got[901].n_tokens == 1 and got[55].score < 0
    network = neural_lm.Network(np.full(neural_lm.CLASSES, 1 / neural_lm.CLASSES))
    every = np.arange(neural_lm.CLASSES)
    assert np.exp(network.log_probability(every * 0 + 3, every * 0 + 5, every)).sum() == pytest.approx(1, abs=1e-4)


def test_model_does_not_depend_on_the_number_of_tasks(spark):
    docs = table(spark, [(i, " ".join(prose(k, 8) for k in random.Random(i).choices(range(12), k=30))) for i in range(200)])
    sums = [neural_lm.language_scores(docs.repartition(n), docs.where("doc_id < 150").repartition(n)).where("doc_id >= 150")
            .agg(F.sum("score"), F.sum("base_score")).first() for n in (1, 16)]
    assert sums[0][0] == pytest.approx(sums[1][0], rel=0.03) and all(score > base for score, base in sums)


def test_segments_match_all_intervals():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores = rng.integers(-4, 5, 30).astype(float)
        total = np.concatenate([[0], np.cumsum(scores)])
        best = max(total[j] - total[i] for i in range(30) for j in range(i + 1, 31))
        assert max((s for s, _, _ in toxicity.segments(scores)), default=0) == max(best, 0)


def test_toxic_words_and_their_stems(spark):
    rows = [(i, prose(i, 60) + (f" zzzz{prose(-i, 1)} zzzz{prose(-i - 1, 1)}" if i % 4 == 0 else "")) for i in range(400)]
    labelled = table(spark, rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    docs = table(spark, [(1, prose(5001, 60) + " zzzzgag zzzzbab " + prose(5002, 60)), (2, prose(5003, 120)), *ODD])
    got = by_id(toxicity.score(docs, toxicity.learn(labelled)))
    assert got[1].score > 0.7 and all(got[i].score < 0.7 for i in (2, 900, 901, 902, 903))
    assert got[1].passages[0].first_word == 60
    assert max(r.score for r in toxicity.score(docs, toxicity.learn(labelled.where("toxic = 0"))).collect()) < 0.1


def test_surrogates_keep_kind_and_identity(spark):
    # Invented people and numbers.
    text = "Frau Erika Zufall (erika.zufall7@post.example.org, +1 (414) 555-7134) met Herr Otto Beispiel at 93.184.2.9, card 4111 1111 1111 1111."
    docs = table(spark, [(1, text), (2, "Frau Erika Zufall called +1 (414) 555-7134."), (3, "Nothing here."), *ODD])
    got = by_id(surrogates.with_surrogates(docs, b"key"))
    assert got[1].n_replaced == 8 and got[2].n_replaced == 3 and got[3].text == "Nothing here." and got[900].text is None
    for value in ("Erika", "Otto", "zufall7", "555-7134", "93.184.2.9", "4111 1111 1111 1111"):
        assert value not in got[1].text
    name = re.match(r"Frau (\w+a \w+)", got[1].text)[1]
    assert got[2].text.startswith(f"Frau {name} called +1 (")
    card = re.sub(r"\D", "", re.search(r"card ([\d ]+)", got[1].text)[1])
    assert len(card) == 16 and surrogates.check_digit(card[:-1]) == int(card[-1])


def test_one_surrogate_in_every_form(spark):
    # Invented people and numbers.
    texts = ["Mr Kestrel and DR KESTREL and Kestrel's dog", "Mrs Jane Kestrel left; Jane Kestrel waved to Dr. Jane Kestrel", "Dr Jane Kestrel, Mrs Jane Heron, Mr Jane Heron",
             "414-555-7134 or (414) 555-7134 or +1 414 555 7134", "4111 1111 1111 1111, 4111111111111111", "Ann.Heron@post.example.org ann.heron@post.example.org",
             "Jane Kestrel has no title here"]
    text = {i: r.text for i, r in by_id(surrogates.with_surrogates(table(spark, [*enumerate(texts), *ODD]), b"key")).items()}
    surname = re.fullmatch(r"Mr (\w+) and DR (\w+) and (\w+)'s dog", text[0]).groups()
    assert {x.lower() for x in surname} == {surname[0].lower()} and surname[1].isupper() and surname[0] != "Kestrel"
    first = re.match(r"Mrs (\w+a) ", text[1])[1]
    assert text[1] == f"Mrs {first} {surname[0]} left; {first} {surname[0]} waved to Dr. {first} {surname[0]}"
    assert re.fullmatch(rf"Dr {first} {surname[0]}, Mrs {first} (\w+), Mr (?!{first})\w+ \1", text[2])
    a, b, c = (re.sub(r"\D", "", x) for x in text[3].split(" or "))
    assert a == b == c[1:] != "4145557134" and re.fullmatch(r"\d{3}-\d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4} or \+1 \d{3} \d{3} \d{4}", text[3])
    assert len({x.replace(" ", "") for x in text[4].split(", ")}) == 1 and len({x.lower() for x in text[5].split()}) == 1
    assert text[6] == texts[6]


def test_same_format_is_one_to_one():
    assert len({surrogates.same_format(b"k", f"{i:03d}-x") for i in range(1000)}) == 1000


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 6)).round(1)
    vectors[20:60] = vectors[10]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 6), (502, [float("nan")] * 6), (503, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (504, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q in range(0, 150, 10):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        assert got[q] == [i for i in np.lexsort((np.arange(150), apart)).tolist() if i != q][:10]
    assert set(got) == set(range(0, 150, 10)) and neighbours.nearest(df.limit(0), df).count() == 0


def test_all_operators_on_an_empty_table(spark):
    docs = table(spark, ODD).limit(0)
    profiles = language.learn_profiles(docs)
    for out in (shingle_join.shingle_groups(docs), shingle_join.one_per_group(docs), language.in_known_language(docs, profiles), mixing.mixed(docs),
                line_dedup.repeated_lines(docs), neural_lm.language_scores(docs, docs), surrogates.with_surrogates(docs, b"k"),
                toxicity.score(docs, toxicity.learn(docs.withColumn("toxic", F.lit(1))))):
        assert out.count() == 0
