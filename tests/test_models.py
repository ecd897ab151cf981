"""Model quality on held-out data and order-free pair scores."""

from __future__ import annotations

from anais.operators import models as M
from anais.plans.common import load_current
from anais.sources.csv import csv_report_sink
from anais.sources.tables import read_table


def test_theme_classifier_beats_baseline(spark, sf001):
    records = load_current(spark, sf001).cache()
    labelled = M.theme_labels(records)
    trained = M.train_theme_model(labelled)
    acc, base = M.held_out_accuracy(trained, labelled)
    assert acc >= 0.8 and acc > base + 0.3
    pred = M.predict_themes(trained, records, M.theme_spellings(labelled))
    assert pred.count() == records.count()


def test_pairs_are_scored_after_a_report_in_the_same_session(spark, scratch):
    rows = [("ana lima", "ana lyma", "1"), ("ana lima", "rui costa", "0")] * 6
    answers = spark.createDataFrame(rows, "nome1 string, nome2 string, usar string")
    labelled = M.pair_labels(answers)
    model = M.train_pair_model(labelled)
    own = model.transform(M.pair_features(labelled.distinct())).orderBy("nome2").collect()
    csv_report_sink(answers, f"{scratch}/report")
    scores = [r.p_match for r in M.score_pairs(model, labelled.select("nome1", "nome2").distinct()).orderBy("nome2").collect()]
    assert all(abs(p - r.probability[1]) < 1e-9 for p, r in zip(scores, own, strict=True))


def test_pair_model_auc_and_symmetry(spark, sf001):
    labelled = M.pair_labels(read_table(spark, sf001, "review_answers")).cache()
    model = M.train_pair_model(labelled)
    assert M.held_out_auc(model, labelled) >= 0.75
    pairs = labelled.select("nome1", "nome2")
    a = {(r.nome1, r.nome2): r.p_match for r in M.score_pairs(model, pairs).collect()}
    swapped = pairs.selectExpr("nome2 AS nome1", "nome1 AS nome2")
    b = {(r.nome2, r.nome1): r.p_match for r in M.score_pairs(model, swapped).collect()}
    for k, v in a.items():
        assert 0.0 <= v <= 1.0
        assert abs(v - b[k]) < 1e-9


def test_theme_model_is_as_wide_as_its_vocabulary(spark):
    # Made-up records: the word tells the theme; "de" is a stop word.
    rows = [(i, f"Palavra{i % 3}", "de texto" if i % 2 else None, f"tema {i % 3}") for i in range(60)]
    records = spark.createDataFrame(rows, "codigo long, titulo string, resumo string, temario string")
    counted = M.word_counts(records)
    assert [sorted(r[0].values) for r in counted.orderBy("codigo").select("word_counts").head(2)] == [[2.0], [1.0, 2.0]]
    labelled = M.theme_labels(counted.drop("titulo", "resumo"))
    trained = M.train_theme_model(labelled)
    assert trained[1].stages[-1].numFeatures == 4
    found = M.predict_themes(trained, labelled, M.theme_spellings(labelled)).collect()
    assert {r.codigo: r.predicted for r in found} == {r[0]: r[3] for r in rows}
