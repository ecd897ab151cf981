"""Each query against its reference SQL in DuckDB, on two data folders."""

from __future__ import annotations

import pytest

from anais.plans import audit, institutions, names, programme, publishing, records, review
from anais.plans import audit_sql as A
from anais.plans import institutions_sql as I
from anais.plans import names_sql as N
from anais.plans import programme_sql as G
from anais.plans import publishing_sql as P
from anais.plans import records_sql as R
from anais.plans import review_sql as V
from anais.plans import analytics_sql as Y
from anais.plans.analytics import author_theme_sets, coauthor_pairs, duplicate_titles, near_duplicate_abstracts, top_authors

from conftest import data_root
from helpers import duckdb_rows, rows

CASES = [
    (records.load_submissions, R.CURRENT_RECORDS_SQL),
    (records.submission_quarantine, R.QUARANTINE_SQL),
    (records.constraint_violations, R.CONSTRAINT_VIOLATIONS_SQL),
    (records.export_changes, R.EXPORT_CHANGES_SQL),
    (records.records_as_of, R.RECORDS_AS_OF_THIRD_EXPORT_SQL),
    (records.revised_records, R.REVISED_RECORDS_SQL),
    (records.metadata_report, R.METADATA_REPORT_SQL),
    (records.csv_report_roundtrip, R.METADATA_REPORT_SQL),
    (records.refresh_records_table, R.CURRENT_RECORDS_SQL),
    (records.merge_submission_exports, R.CURRENT_RECORDS_SQL),
    (audit.invalid_emails, A.INVALID_EMAILS_SQL),
    (audit.email_domains, A.EMAIL_DOMAINS_SQL),
    (audit.domain_mx_status, A.DOMAIN_MX_STATUS_SQL),
    (audit.email_audit, A.EMAIL_AUDIT_SQL),
    (audit.modality_counts, A.MODALITY_COUNTS_SQL),
    (audit.modality_cleanup, A.MODALITY_CLEANUP_SQL),
    (audit.theme_modality_counts, A.THEME_MODALITY_COUNTS_SQL),
    (names.author_mentions, N.AUTHOR_MENTIONS_SQL),
    (names.author_rollup, N.AUTHOR_ROLLUP_SQL),
    (names.name_parts, N.NAME_PARTS_SQL),
    (author_theme_sets, N.AUTHOR_THEME_SETS_SQL),
    (top_authors, N.TOP_AUTHORS_SQL),
    (coauthor_pairs, N.COAUTHOR_PAIRS_SQL),
    (duplicate_titles, N.DUPLICATE_TITLES_SQL),
    (near_duplicate_abstracts, Y.NEAR_DUPLICATE_ABSTRACTS_SQL),
    (review.review_sheet_load, V.REVIEW_SHEET_LOAD_SQL),
    (review.review_edges, V.REVIEW_EDGES_SQL),
    (review.correction_map, V.CORRECTION_MAP_SQL),
    (review.answer_validity, V.ANSWER_VALIDITY_SQL),
    (review.apply_corrections, V.APPLY_CORRECTIONS_SQL),
    (institutions.institution_units, I.INSTITUTION_UNITS_SQL),
    (institutions.apply_institution_overrides, I.APPLY_INSTITUTION_OVERRIDES_SQL),
    (institutions.expand_institution_aliases, I.EXPAND_INSTITUTION_ALIASES_SQL),
    (institutions.normalize_institutions, I.NORMALIZE_INSTITUTIONS_SQL),
    (institutions.institution_counts, I.INSTITUTION_COUNTS_SQL),
    (institutions.institution_alias_gaps, I.INSTITUTION_ALIAS_GAPS_SQL),
    (institutions.author_institutions, I.AUTHOR_INSTITUTIONS_SQL),
    (institutions.author_institution_conflicts, I.AUTHOR_INSTITUTION_CONFLICTS_SQL),
    (programme.typed_outline, G.TYPED_OUTLINE_SQL),
    (programme.outline_fill, G.OUTLINE_FILL_SQL),
    (programme.theme_sequence, G.THEME_SEQUENCE_SQL),
    (programme.item_sequence, G.ITEM_SEQUENCE_SQL),
    (programme.outline_reconciliation, G.OUTLINE_RECONCILIATION_SQL),
    (programme.outline_modality_mismatch, G.OUTLINE_MODALITY_MISMATCH_SQL),
    (programme.theme_balance_report, G.THEME_BALANCE_SQL),
    (programme.programme_notices, G.PROGRAMME_NOTICES_SQL),
    (publishing.assign_parts, P.ASSIGN_PARTS_SQL),
    (publishing.config_lookup, P.CONFIG_LOOKUP_SQL),
    (publishing.json_contributors, P.JSON_CONTRIBUTORS_SQL),
    (publishing.contributor_reconciliation, P.CONTRIBUTOR_RECONCILIATION_SQL),
    (publishing.contents_summary, P.CONTENTS_SUMMARY_SQL),
    (publishing.markdown_dump, P.MARKDOWN_DUMP_SQL),
    (publishing.anchor_table, P.ANCHOR_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = f"{data_root()}/{folder}"
    assert rows(query(spark, d).collect()) == duckdb_rows(d, sql)
