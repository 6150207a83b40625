"""Language identification, benchmark matches, personal data and the source mix."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.llm import decontamination, language_id, personal_data, source_mix


def test_gradients_match_small_changes():
    model = language_id.ByteGru(["a", "b"])
    rows, _, lengths = language_id.stretches([b"some text", b"other words " * 8])
    targets = np.array([0, 1, 1])

    def loss():
        steps = rows.T
        found = model._probabilities(model._run("ahead", steps), model._run("behind", steps))
        right = -np.log(found[:, np.arange(3), targets].astype(np.float64))
        return (right * (np.arange(language_id.STRETCH)[:, None] < lengths)).sum() / lengths.sum()

    slopes = model.gradients(rows, lengths, targets)
    for name, place in (("ahead_into", (ord("o"), 3)), ("behind_into", (ord("e"), 12)), ("ahead_back", (2, 20)), ("behind_back", (1, 5)), ("bias", (0,))):
        weight, size = model.weights[name], np.float32(1e-2)
        weight[place] += size
        up = loss()
        weight[place] -= 2 * size
        down = loss()
        weight[place] += size
        assert slopes[name][place] == pytest.approx((up - down) / (2 * size), rel=0.05, abs=1e-4)


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.train_language_model(docs)
    judged = docs.filter(language_id.held_out()).select("lang", language_id.language(model, F.col("text"))["lang"].alias("found"))
    assert judged.filter("found = lang").count() >= 0.98 * judged.filter("lang is not null and found != 'und'").count()


def test_texts_that_open_with_the_same_boilerplate_are_told_apart(spark):
    """Documents made up for the test: 6,000 equal bytes first, then words of one of two languages."""
    draw = random.Random(1)
    words = {"aa": ["kato", "limo", "tuka"], "bb": ["schwer", "nicht", "zwei"]}
    rows = [(i, "Terms apply to all. " * 300 + " ".join(draw.choices(words[lang], k=1000)), lang) for i in range(60) for lang in [("aa", "bb")[i // 2 % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, updates=100)
    judged = docs.select("lang", language_id.language(model, F.col("text"))["lang"].alias("found"))
    assert judged.filter("found = lang").count() >= 57


def test_only_the_most_common_labels_are_learned(spark):
    rows = [(i, "some words", "en" if i % 2 else f"junk{i}") for i in range(80)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), updates=1, most_languages=3)
    assert len(model.languages) == 3 and "en" in model.languages


def test_texts_without_letters_have_no_language(documents, nothing):
    model = language_id.train_language_model(documents, updates=2)
    found = documents.select("text", language_id.language(model, F.col("text")).alias("l")).collect()
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.l.score <= 1 for r in found)
    assert language_id.train_language_model(nothing) is None
    assert language_id.with_known_language(nothing).count() == 0
    assert language_id.with_known_language(documents, updates=2).columns == documents.columns


def test_unlabelled_documents_with_letters_are_kept(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.with_known_language(unlabelled)
    assert kept.columns == documents.columns
    assert kept.count() == documents.filter(F.col("text").rlike(r"\p{L}")).count() > 0


def test_copied_and_reworded_items_are_found(spark, documents, nothing):
    draw = random.Random(3)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(4000)]
    prose = lambda n: [draw.choice(common if draw.random() < 0.5 else rare) for _ in range(n)]
    items = [prose(40) for _ in range(20)]
    rows, expected = [], set()
    for doc in range(300):
        words = prose(draw.randrange(30, 400))
        if doc % 10 == 0:
            item = doc // 10 % 20
            copy = list(items[item])
            if doc % 20 == 0:  # reworded: a quarter of the words, but not the answer
                for place in draw.sample(range(30), 10):
                    copy[place] = "other"
            at = draw.randrange(len(words))
            words[at:at] = copy
            expected.add((doc, item))
        rows.append((doc, " ".join(words).upper() if doc % 3 else " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(w), " ".join(w[-3:])) for i, w in enumerate(items)] + [(99, None, None)], "item_id long, text string, answer string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark, items_at_once=11)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.without_benchmark(docs, benchmark).count() == 300 - len(expected)
    kept = decontamination.without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == documents.count()
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.filter("false")).count() == 0


@pytest.mark.parametrize("sentences", [1, 2])
def test_reworded_items_are_found_by_their_last_words_whatever_the_punctuation(spark, sentences):
    draw = random.Random(5)
    prose = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items, rows = [prose(40) for _ in range(20)], []
    for doc in range(100):
        words = prose(150)
        if doc < 20:  # three words of ten are others, but not those of the answer
            copy = list(items[doc])
            for place in draw.sample(range(26), 12):
                copy[place] = "other"
            words[60:60] = [*copy[:-1], copy[-1] + ("”," if doc % 2 else "")]
        rows.append((doc, " ".join(words)))
    ends = {1: lambda w: " ".join(w) + ".", 2: lambda w: f"{' '.join(w[:30])}? “{' '.join(w[30:])}.”"}
    benchmark = spark.createDataFrame([(i, ends[sentences](w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(r.has_answer and r.words_in_order < 0.8 * r.item_words for r in found)


# Addresses and numbers made up for the test.
PERSONAL = [
    "a@b.comfoo@c.de x", "a@b.c._x@d.e x@y a@b..c %@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1111 4111  1111 1111 1111 1 2 3", "+1 (234) 555-7777. +1 2 +999999999999999999 ++12345678",
    "é" * 10 + "a@b.co ü 1.1.1.1", "", None, "1" * 30_000, "a" * 60_000, "@" * 1000, "a.b@" * 2000, "x@y.z@w.v-_+k@l.m",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_certain_spans_are_those_of_the_patterns(spark, documents, nothing):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.personal_data(docs).select("doc_id", personal_data.described("base").alias("found")).collect()}
    for i, text in enumerate(PERSONAL):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]
        assert found[i] == ",".join(spans)
    assert personal_data.personal_data(documents).count() == documents.count()
    assert personal_data.personal_data(nothing).count() == 0


def test_a_text_with_very_many_numbers(spark):
    draw = random.Random(8)
    # Made-up log lines and one unbroken run of numbers.
    lines = [f"+1 (555) {draw.randrange(100, 999)}-{draw.randrange(1000, 9999)} 10.0.{draw.randrange(300)}.7 id {draw.randrange(10**12)}" for _ in range(12_500)]
    texts = ["\n".join(lines), " ".join(str(draw.randrange(10, 10**6)) for _ in range(50_000))]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    found = personal_data.personal_data(docs).select("doc_id", personal_data.described("base").alias("found")).collect()
    spans = [",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])) for text in texts]
    assert sorted(map(tuple, found)) == sorted([*enumerate(spans)] * 2)


def made_up_card(draw, gap):
    digits = [draw.randrange(10) for _ in range(15)]
    last = next(d for d in range(10) if holds("card", "".join(map(str, [*digits, d]))))
    text = "".join(map(str, [*digits, last]))
    return gap.join(text[i : i + 4] for i in range(0, 16, 4))


def test_similar_numbers_are_added(spark):
    draw = random.Random(4)
    card = lambda gap: made_up_card(draw, gap)
    rows = [(i, f"pay {card(draw.choice(' -'))} now or {draw.randrange(10**15, 10**16 - 1)} then") for i in range(400)]
    rows += [(1000 + i, f"pay {card('.')} now") for i in range(5)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    added = {r.doc_id for r in found if len(r.spans) > len(r.base)}
    assert {1000, 1001, 1002, 1003, 1004} <= added
    assert all(set(r.base) <= set(r.spans) for r in found)


def test_numbers_next_to_others_are_added(spark):
    draw = random.Random(6)
    phone = lambda: f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    rows = [f"pay {made_up_card(draw, draw.choice(['', ' ', '-']))} now or {draw.randrange(10**15, 10**16 - 1)} then" for _ in range(400)]
    rows += [f"call {phone()} now or {draw.randrange(10**9, 10**10 - 1)} then, from 190.137.{draw.randrange(256)}.204" for _ in range(400)]
    cards, phones = [(made_up_card(draw, ""), made_up_card(draw, "")) for _ in range(5)], [phone() for _ in range(5)]
    first = len(rows)
    rows += [f"pay {a} {b} now" for a, b in cards] + [f"call {p} 190.137.223.204 now" for p in phones]
    wanted = [["card:4:20", "card:21:37"]] * 5 + [["ip:23:38", "phone:5:22"]] * 5
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.personal_data(docs).filter(F.col("doc_id") >= first).orderBy("doc_id")
    assert [r.found.split(",") for r in found.select(personal_data.described("spans").alias("found")).collect()] == wanted


def shares(sizes, weights, passes=3):
    target, held = {}, set()
    while True:
        left = sum(sizes.values()) - sum(passes * sizes[s] for s in held)
        free = {s: w for s, w in weights.items() if s not in held}
        target = {s: passes * sizes[s] if s in held else left * weights[s] / sum(free.values()) for s in sizes}
        over = {s for s in free if target[s] > passes * sizes[s] + 1e-6}
        if not over:
            return target
        held |= over


def test_sources_meet_their_targets(spark, documents, nothing):
    draw = random.Random(5)
    sources = ["b", "é", "a", None, "z", "Z"]
    rows = [(i, "w " * draw.randrange(60), draw.choices(sources, (50, 1, 20, 5, 1, 10))[0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in source_mix.curriculum(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        sizes[source] += len(text.split())
        taken[source] += found[i].taken
        assert found[i].size == len(text.split()) and found[i].taken <= 3 * found[i].size
        assert all(0 <= p <= 1 for p in found[i].positions)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for i, _, source in rows:
        assert found[i].target == pytest.approx(target[source]) and found[i].source_size == sizes[source]
    assert all(abs(taken[s] - target[s]) <= 30 for s in sizes)
    assert {r.doc_id: r for r in source_mix.curriculum(docs.repartition(7)).collect()} == found
    turns = sorted((p, place) for r in found.values() for p, place in zip(r.positions, r.places, strict=True))
    assert [place for _, place in turns] == list(range(len(turns)))
    mixed = source_mix.mixed_documents(docs)
    assert mixed.count() == sum(len(r.positions) for r in found.values())
    assert source_mix.mixed_documents(documents).columns == documents.columns
    assert source_mix.curriculum(documents).count() == documents.count()
    assert source_mix.mixed_documents(nothing).count() == 0


def test_heavier_weight_comes_when_it_is_due(spark):
    due = spark.range(5).select(source_mix.due(F.col("id") / 4, F.lit(0.5)).alias("late"), source_mix.due(F.col("id") / 4, F.lit(-0.5)).alias("early")).collect()
    for i, r in enumerate(due):
        assert 0.5 * r.late + 0.5 * r.late**2 == pytest.approx(i / 4)
        assert 1.5 * r.early - 0.5 * r.early**2 == pytest.approx(i / 4)


def test_rare_kinds_of_numbers_are_learned_too(spark):
    is_rare, is_right = F.col("id") >= 400_000, F.col("id") % 2 == 0
    names = {"is_card": ~is_rare, "is_phone": is_rare, "luhn": ~is_rare & is_right, "plus": is_rare}
    rows = spark.range(400_008).select(
        "id", F.lit(0).alias("twin"), F.when(is_rare, 3).otherwise(2).alias("kind"), F.lit(0).alias("start"), F.lit(False).alias("is_open"),
        (is_rare | is_right).cast("double").alias("label"),
        *(names.get(name, F.lit(False)).cast("double").alias(name) for name in personal_data.FEATURES),
    )
    _, thresholds = personal_data.train_span_model(rows, min_precision=0.98)
    assert set(thresholds) == {2, 3}
