"""Corpus analytics queries: author sets, sketches, duplicates, co-authorship."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anais.operators import names as N
from anais.operators import stats as S
from anais.plans.common import load_current
from anais.session import materialize


def _mentions_and_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = load_current(spark, data_dir, "autores", "temario")
    return N.author_mentions(records), records


def author_theme_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _mentions_and_records(spark, data_dir)
    return S.author_theme_sets(m, r)


def approx_authors_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _mentions_and_records(spark, data_dir)
    return S.approx_authors_by_theme(m, r)


def abstract_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.length_quantiles(load_current(spark, data_dir, "modalidade_aprovada", "resumo"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.duplicate_titles(load_current(spark, data_dir, "titulo"))


def near_duplicate_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = materialize(load_current(spark, data_dir, "resumo"), "abstracts")
    return S.near_duplicates(records)


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = _mentions_and_records(spark, data_dir)
    return S.coauthor_pairs(m)


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = _mentions_and_records(spark, data_dir)
    return S.coauthor_components(m)


def top_authors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    m, _ = _mentions_and_records(spark, data_dir)
    return S.top_names(m, k)


def duplicate_submission_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are one work submitted several times, with the one to keep."""
    records, _ = materialize(load_current(spark, data_dir, "titulo", "resumo"), "titled-abstracts")
    return S.duplicate_groups(records)
