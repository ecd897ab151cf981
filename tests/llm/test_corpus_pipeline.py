"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark):
    rng = random.Random(1)
    words = {"xx": ["bar", "bor", "bir", "rab"], "yy": ["zeló", "lózu", "zuló", "óze"]}
    text = lambda lang: " ".join("".join(rng.choices(words[lang], k=3)) for _ in range(80))
    rows = [(k, text("xx" if k % 2 else "yy"), "xx" if k % 2 else "yy", f"s{k % 3}", k) for k in range(120)]
    rows += [(200, rows[0][1], "yy", "s0", 0), (201, rows[1][1] + " rabbar", "xx", "s1", 0)]
    rows += [(300, None, "xx", "s0", 0), (301, "", None, None, None), (302, "rab bar", "xx", "s2", 1), (303, "12 %", "xx", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert kept["language_id"] == {*range(120), 200, 201, 302}
    assert kept["quality_rules"] == {*range(120), 200, 201}
    assert kept["near_duplicates"] == {*range(120)}
    assert 90 <= len(kept["source_mix"]) <= 102
    final = corpus_pipeline.STAGES[4][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in final} == kept["source_mix"] and all(r["n_tokens"] > 80 for r in final)
