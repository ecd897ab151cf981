"""Held-out accuracy of both classifiers on made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from anais.llm.language_id import identify_language, in_training_fold, ngram_counts, train_language_model
from anais.llm.quality_classifier import grade_text, train_grade_model
from anais.llm.samples import sample_per_label


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ba", "bo", "ri", "ta"], "bb": ["ze", "lu", "ri", "ó"], "cc": ["ke", "ta", "lu", "sch"]}
    rows = [(k, lang := "abc"[k % 3] * 2, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))) for k in range(600)]
    rows += [(900, "aa", None), (901, "bb", " 12 % "), (902, None, "babo riba")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = train_language_model(docs.filter(in_training_fold(F.col("doc_id"))), sample_rows=300)
    found = docs.select("*", (~in_training_fold(F.col("doc_id"))).alias("held"), identify_language(F.col("text"), model).alias("f"))
    found = {r["doc_id"]: r for r in found.collect()}
    held = [r for r in found.values() if r["held"] and r["doc_id"] < 900]
    assert sum(r["f"]["lang"] == r["lang"] for r in held) >= 0.95 * len(held) > 50
    assert {tuple(found[k]["f"]) for k in (900, 901)} == {("und", 0.0)}
    nothing = train_language_model(docs.filter("lang = 'zz'"))
    assert {r[0]["lang"] for r in docs.select(identify_language(F.col("text"), nothing)).collect()} == {"und"}


def test_a_text_counts_alike_beside_any_other():
    texts = ["Der Hund", None, "x", "", " été, 12 ", "a b"]
    counts, has_letter = ngram_counts(texts)
    for k, text in enumerate(texts):
        alone = ngram_counts([text])
        assert (counts[k] == alone[0][0]).all() and has_letter[k] == alone[1][0]


def test_rare_language_is_learned(spark):
    rng = random.Random(4)
    parts = {"aa": ["ba", "bo", "ri", "ta"], "bb": ["ze", "lu", "ri", "ó"], "cc": ["ke", "ta", "lu", "sch"]}
    lang = lambda k: "cc" if k % 100 == 0 else "ab"[k % 2] * 2
    text = lambda name: " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(30))
    docs = spark.createDataFrame([(k, lang(k), text(lang(k))) for k in range(4000)], "doc_id long, lang string, text string")
    model = train_language_model(docs.filter("doc_id < 3000"), sample_rows=60)
    found = docs.filter("doc_id >= 3000 and lang = 'cc'").select(identify_language(F.col("text"), model).alias("f")).collect()
    assert len(found) == 10 and all(r["f"]["lang"] == "cc" and r["f"]["score"] >= 0.5 for r in found)


def test_samples_hold_every_label(spark):
    rows = [(k, "rare" if k < 5 else "some" if k < 60 else "hot") for k in range(5000)] + [(None, "same")] * 300
    ratings = spark.createDataFrame(rows, "doc_id long, grade string").repartition(3)
    for most, want in ((95, {"rare": 5, "some": 30, "hot": 30, "same": 30}), (2, dict.fromkeys(["rare", "some", "hot", "same"], 1))):
        sample, drawn = sample_per_label(ratings, "grade", most)
        got = sample.collect()
        assert Counter(r["grade"] for r in got) == want and sorted(map(str, got)) == sorted(map(str, sample.collect()))
        assert drawn["hot"] == want["hot"] / 4940


def test_rare_grade_keeps_its_probability(spark):
    # Made-up ratings: one word goes with grade 0 in one of eleven texts, so such texts are more likely good.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    grade = lambda k: 0 if k % 50 == 0 else 1
    marked = lambda k: k % 50 == 0 or k % 5 == 1
    rows = [(k, " ".join([word() for _ in range(20)] + ["doubtful"] * marked(k)), grade(k)) for k in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_grade_model(docs, docs, 2, sample_rows=200)
    reach = [r[0] for r in docs.filter("text like '%doubtful'").select(F.get(grade_text(F.col("text"), model)["reach"], 0)).collect()]
    assert 0.8 < sum(reach) / len(reach) < 0.98


def test_grades_of_held_out_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    rows = []
    for k in range(1500):
        grade = rng.choice([0, 1, 2, 2, 2])
        words = [word() for _ in range(rng.randrange(20, 120))]
        words[:4] = {0: rng.choices(["foulone", "foultwo"], k=4), 1: ["###", "|", "|", "###"], 2: words[:4]}[grade]
        rng.shuffle(words)
        rows.append((k, " ".join(words), grade))
    docs = spark.createDataFrame(rows + [(9000, None, None)], "doc_id long, text string, grade int")
    model = train_grade_model(docs, docs.filter("doc_id < 1000").select("doc_id", "grade"), 3, sample_rows=900)
    graded = docs.filter("doc_id >= 1000").select("doc_id", "grade", grade_text(F.col("text"), model).alias("g")).collect()
    held = [r for r in graded if r["doc_id"] < 9000]
    assert sum((r["g"]["reach"][0] >= 0.5) == (r["grade"] > 0) for r in held) >= 0.95 * len(held)
    mean = [sum(r["g"]["expected"] for r in held if r["grade"] == g) / sum(r["grade"] == g for r in held) for g in range(3)]
    assert mean == sorted(mean) and all(r["g"]["reach"] == sorted(r["g"]["reach"], reverse=True) for r in graded)
