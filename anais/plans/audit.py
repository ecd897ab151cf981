"""E-mail and category audit queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import categories as C
from anais.operators import emails as E
from anais.plans.common import config_map, load_current
from anais.plans.records import out_dir, written_report
from anais.sources.csv import csv_report_sink
from anais.sources.tables import read_table


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.invalid_emails(load_current(spark, data_dir, "e_mail"))


def email_domains(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct domains; also written as a header-less CSV sorted by domain."""
    df = E.email_domains(load_current(spark, data_dir, "e_mail"))
    return written_report(df, out_dir(spark, out, "reports", "domains"), [F.col("domain")], header=False)


def domain_mx_status(spark: SparkSession, data_dir: str) -> DataFrame:
    domains = E.email_domains(load_current(spark, data_dir, "e_mail"))
    return E.mx_status(domains, read_table(spark, data_dir, "mx_snapshot"))


def email_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole e-mail check; writes the flagged list, the domain list and the audit."""
    base = out_dir(spark, out, "reports", "email_audit")
    records = load_current(spark, data_dir, "e_mail").select("codigo", "e_mail").cache()
    csv_report_sink(E.invalid_emails(records), f"{base}/invalid_emails", [F.col("codigo")])
    csv_report_sink(E.email_domains(records), f"{base}/domains", [F.col("domain")], header=False)
    audit = E.email_audit(records, read_table(spark, data_dir, "mx_snapshot"))
    csv_report_sink(audit, f"{base}/audit", [F.col("domain")])
    return audit


def modality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_counts(load_current(spark, data_dir, "modalidade_aprovada"), "modalidade_aprovada")


def modality_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    canon = config_map(spark, data_dir, "modalidade").select("key")
    return C.spelling_cleanup(load_current(spark, data_dir, "modalidade_aprovada"), "modalidade_aprovada", canon)


def theme_modality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = ["temario", "modalidade_aprovada"]
    return C.cross_counts(load_current(spark, data_dir, *kinds), kinds)
