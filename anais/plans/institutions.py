"""Institution clean-up queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import institutions as I
from anais.operators.similarity import edit_distance_pairs
from anais.plans.common import load_current
from anais.plans.records import out_dir
from anais.session import materialize
from anais.sources.documents import table_refresh
from anais.sources.tables import read_table


def institution_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.institution_units(load_current(spark, data_dir))


def apply_institution_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.apply_overrides(load_current(spark, data_dir), read_table(spark, data_dir, "institution_overrides"))


def _expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.expand_aliases(
        apply_institution_overrides(spark, data_dir), read_table(spark, data_dir, "institution_aliases")
    )


def expand_institution_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _expanded(spark, data_dir).select("codigo", "instituicao", "abrev", "nome", "institution")


def normalize_institutions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Overrides, aliases and units; the table is stored (replaced on rerun) and returned."""
    units = I.normalize_institutions(
        load_current(spark, data_dir),
        read_table(spark, data_dir, "institution_overrides"),
        read_table(spark, data_dir, "institution_aliases"),
    )
    return table_refresh(units, out_dir(spark, out, "institutions", "normalized"))


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.normalize_institutions(
        load_current(spark, data_dir),
        read_table(spark, data_dir, "institution_overrides"),
        read_table(spark, data_dir, "institution_aliases"),
    )


def institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_current(spark, data_dir)
    total = records.select(F.count(F.lit(1))).scalar()
    return I.institution_counts(_units(spark, data_dir), total)


def institution_alias_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.alias_gaps(_expanded(spark, data_dir))


def institution_variant_pairs(spark: SparkSession, data_dir: str, max_ratio: float = 0.15) -> DataFrame:
    return edit_distance_pairs(I.unit_keys(_units(spark, data_dir)), max_ratio)


def author_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    from anais.operators.names import author_mentions
    from anais.operators.stats import author_institutions as _ai

    return _ai(author_mentions(load_current(spark, data_dir, "autores")), _units(spark, data_dir))


def author_institution_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names that appear with two or more institutions, with the records behind each."""
    from anais.operators.names import author_mentions

    return I.institution_conflicts(author_mentions(load_current(spark, data_dir, "autores")), _units(spark, data_dir))


def institution_clusters(spark: SparkSession, data_dir: str, max_ratio: float = 0.15) -> DataFrame:
    """Institution spellings that are near-identical or linked by a review, with one spelling to use for each group."""
    cleaned, _ = materialize(_units(spark, data_dir), "cleaned-units")
    alike = edit_distance_pairs(I.unit_keys(cleaned), max_ratio).select(F.col("key1").alias("src"), F.col("key2").alias("dst"))
    reviewed = I.override_links(institution_units(spark, data_dir), cleaned, apply_institution_overrides(spark, data_dir))
    return I.institution_clusters(cleaned, alike.unionByName(reviewed))
