"""E-mail audit: suspect address fields, mail domains and their probe status.

Domains come from splitting the whole field, so a record with several
addresses contributes each distinct domain once. Probe results are a supplied
table (one row per domain); no network lookup happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field passes when it starts with a plain local part followed by '@'.
PLAIN_LOCAL_PART = r"^[a-z0-9_\-\.]+@"
# Addresses are separated by any run of whitespace, commas and semicolons.
ADDRESS_SPLIT = r"[\s,;]+"
# Everything up to the first '@' is the local part.
LOCAL_PART = r"^[^@]+@"
# A whole address that a notice can be sent to.
ADDRESS = r"\A[a-z0-9_\-.]+@[^@]+\z"


def is_suspect(email: Column) -> Column:
    """True when a non-null field does not start with ``local@``."""
    return email.isNotNull() & ~F.lower(email).rlike(PLAIN_LOCAL_PART)


def invalid_emails(records: DataFrame) -> DataFrame:
    """Records whose e-mail field does not begin with a plain local part and '@'."""
    return records.filter(is_suspect(F.col("e_mail"))).select("codigo", "e_mail")


def field_domains(email: Column) -> Column:
    """Array of lower-case domains of one field (a piece without '@' stays whole)."""
    return F.transform(
        F.split(email, ADDRESS_SPLIT, -1), lambda p: F.lower(F.regexp_replace(p, LOCAL_PART, ""))
    )


def record_domains(records: DataFrame) -> DataFrame:
    """Distinct (codigo, domain, flagged) per record."""
    return records.filter(F.col("e_mail").isNotNull()).select(
        "codigo",
        is_suspect(F.col("e_mail")).alias("flagged"),
        F.explode(F.array_distinct(field_domains(F.col("e_mail")))).alias("domain"),
    )


def email_domains(records: DataFrame) -> DataFrame:
    """Distinct domains across all fields."""
    return record_domains(records).select("domain").distinct()


def mx_status(domains: DataFrame, mx_snapshot: DataFrame) -> DataFrame:
    """Add 'ok', 'fail' or 'unknown' from the probe table (exact domain match)."""
    probes = mx_snapshot.select("domain", "has_mx")
    j = domains.join(probes, "domain", "left")
    status = F.when(F.col("has_mx") == F.lit(True), "ok").when(F.col("has_mx") == F.lit(False), "fail").otherwise("unknown")
    return j.select(*[c for c in domains.columns], status.alias("status"))


def email_audit(records: DataFrame, mx_snapshot: DataFrame) -> DataFrame:
    """Per domain: probe status, records using it and how many are flagged.

    The count runs with partial aggregation, so a domain shared by a third of
    all records is summed map-side before the shuffle.
    """
    per = record_domains(records).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("flagged")).alias("n_flagged"),
    )
    return mx_status(per, mx_snapshot).select("domain", "status", "n_records", "n_flagged")


def domain_record_counts(records: DataFrame) -> DataFrame:
    """Distinct current records per domain."""
    return record_domains(records).groupBy("domain").agg(F.count(F.lit(1)).alias("n_records"))


def usable_addresses(records: DataFrame, mx_snapshot: DataFrame) -> DataFrame:
    """Distinct (codigo, address) of the well-formed addresses whose domain has not failed the mail probe."""
    pieces = records.select("codigo", F.explode(F.split(F.lower("e_mail"), ADDRESS_SPLIT, -1)).alias("address"))
    addresses = pieces.filter(F.col("address").rlike(ADDRESS)).distinct()
    probed = mx_status(addresses.withColumn("domain", F.substring_index("address", "@", -1)), mx_snapshot)
    return probed.filter("status != 'fail'").select("codigo", "address")
