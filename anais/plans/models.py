"""Model queries: name-pair match scores and theme suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anais.operators import models as M
from anais.plans.common import load_current
from anais.plans.names import similar_pairs
from anais.session import materialize
from anais.sources.tables import read_table


def pair_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past answers; score every candidate pair of the blocked join."""
    labelled = M.pair_labels(read_table(spark, data_dir, "review_answers")).cache()
    model = M.train_pair_model(labelled)
    return M.score_pairs(model, similar_pairs(spark, data_dir).select("nome1", "nome2"))


def theme_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on records with a theme; predict a theme for every current record."""
    texts = load_current(spark, data_dir, "titulo", "resumo", "temario")
    records, _ = materialize(M.word_counts(texts).select("codigo", "temario", "word_counts"), "word-counts")
    labelled = M.theme_labels(records)
    model = M.train_theme_model(labelled)
    return M.predict_themes(model, records, M.theme_spellings(labelled))
