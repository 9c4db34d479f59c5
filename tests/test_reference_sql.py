"""Every job against its reference SQL, answered independently by DuckDB."""

import pytest

from aidlens.plans import consolidation as con
from aidlens.plans import dashboard_jobs as dash
from aidlens.plans import field_jobs as fields
from aidlens.plans import index_jobs as ix
from aidlens.plans import report_jobs as rep
from aidlens.plans import run_report
from aidlens.plans import stage_jobs as st
from oracle import compare, duckdb_connection, rows_of_duckdb, rows_of_spark

CASES = {
    "load_grants": (st.load_grants_job, st.LOAD_GRANTS_SQL),
    "tag_grants": (st.tag_grants, st.TAG_GRANTS_SQL),
    "clean_grants": (st.clean_grants, st.CLEAN_GRANTS_SQL),
    "enrich_grants": (st.enrich_grants, st.ENRICH_GRANTS_SQL),
    "goal_long_table": (st.goal_long_table, st.GOAL_LONG_TABLE_SQL),
    "adequacy_index_published": (st.adequacy_index_job, ix.ADEQUACY_INDEX_SQL),
    "refresh_dashboard_tables": (st.refresh_dashboard_tables, st.REFRESH_DASHBOARD_TABLES_SQL),
    "export_main_csv": (st.export_main_csv, st.EXPORT_MAIN_CSV_SQL),
    "export_goal_long_csv": (st.export_goal_long_csv, st.GOAL_LONG_TABLE_SQL),
    "export_index_csv": (st.export_index_csv, ix.ADEQUACY_INDEX_SQL),
    "parse_commitments": (fields.parse_commitments, fields.PARSE_COMMITMENTS_SQL),
    "duration_years": (fields.duration_years, fields.DURATION_YEARS_SQL),
    "year_fields": (fields.year_fields, fields.YEAR_FIELDS_SQL),
    "clean_labels": (fields.clean_label_columns, fields.CLEAN_LABELS_SQL),
    "thematic_score": (fields.thematic_score, fields.THEMATIC_SCORE_SQL),
    "commitment_gap": (fields.commitment_gap, fields.COMMITMENT_GAP_SQL),
    "index_eligible_grants": (fields.index_eligible_grants, fields.INDEX_ELIGIBLE_GRANTS_SQL),
    "country_iso3": (fields.country_iso3, fields.COUNTRY_ISO3_SQL),
    "unmatched_countries": (fields.unmatched_country_names, fields.UNMATCHED_COUNTRIES_SQL),
    "parse_goals": (fields.parse_goals, fields.PARSE_GOALS_SQL),
    "infer_goals": (fields.infer_goals, fields.INFER_GOALS_SQL),
    "assign_goals": (fields.assign_goals, fields.ASSIGN_GOALS_SQL),
    "invalid_value_counts": (rep.invalid_value_counts, rep.INVALID_VALUE_COUNTS_SQL),
    "goal_coverage": (rep.goal_coverage, rep.GOAL_COVERAGE_SQL),
    "goal_distribution": (rep.goal_distribution, rep.GOAL_DISTRIBUTION_SQL),
    "column_completeness": (rep.column_completeness, rep.COLUMN_COMPLETENESS_SQL),
    "duration_histogram": (rep.duration_histogram, rep.DURATION_HISTOGRAM_SQL),
    "year_summary": (rep.year_summary, rep.YEAR_SUMMARY_SQL),
    "label_cardinality": (rep.label_cardinality, rep.LABEL_CARDINALITY_SQL),
    "iso_coverage": (rep.iso_coverage, rep.ISO_COVERAGE_SQL),
    "thematic_summary": (rep.thematic_summary, rep.THEMATIC_SUMMARY_SQL),
    "gap_summary": (rep.gap_summary, rep.GAP_SUMMARY_SQL),
    "duplicate_rows_report": (rep.duplicate_rows_report, rep.DUPLICATE_ROWS_REPORT_SQL),
    "thematic_by_sector": (rep.thematic_by_sector, rep.THEMATIC_BY_SECTOR_SQL),
    "commitment_delivery_by_donor": (rep.commitment_delivery_by_donor, rep.COMMITMENT_DELIVERY_BY_DONOR_SQL),
    "slice_grants": (dash.slice_grants, dash.SLICE_GRANTS_SQL),
    "funding_kpis": (dash.funding_kpis, dash.FUNDING_KPIS_SQL),
    "funding_by_country": (dash.funding_by_country, dash.FUNDING_BY_COUNTRY_SQL),
    "sector_trend": (dash.sector_trend, dash.SECTOR_TREND_SQL),
    "top_donors": (dash.top_donors, dash.TOP_DONORS_SQL),
    "annotated_timeline": (dash.annotated_timeline, dash.ANNOTATED_TIMELINE_SQL),
    "kpis_for_slice": (dash.kpis_for_slice, dash.KPIS_FOR_SLICE_SQL),
    "country_goal_funding": (dash.country_goal_funding, dash.COUNTRY_GOAL_FUNDING_SQL),
    "sector_year_growth": (dash.sector_year_growth, dash.SECTOR_YEAR_GROWTH_SQL),
    "unmapped_funding": (dash.unmapped_funding, dash.UNMAPPED_FUNDING_SQL),
    "goal_funding": (dash.goal_funding, dash.GOAL_FUNDING_SQL),
    "goal_funding_by_sector": (dash.goal_funding_by_sector, dash.GOAL_FUNDING_BY_SECTOR_SQL),
    "goal_funding_by_region": (dash.goal_funding_by_region, dash.GOAL_FUNDING_BY_REGION_SQL),
    "goal_sector_matrix": (dash.goal_sector_matrix, dash.GOAL_SECTOR_MATRIX_SQL),
    "goal_cooccurrence": (dash.goal_cooccurrence, dash.GOAL_COOCCURRENCE_SQL),
    "donor_profiles": (dash.donor_profiles, dash.DONOR_PROFILES_SQL),
    "donor_search": (dash.donor_search, dash.DONOR_SEARCH_SQL),
    "donor_sector_breakdown": (dash.donor_sector_breakdown, dash.DONOR_SECTOR_BREAKDOWN_SQL),
    "donor_year_trend": (dash.donor_year_trend, dash.DONOR_YEAR_TREND_SQL),
    "donor_flows": (dash.donor_flows, dash.DONOR_FLOWS_SQL),
    "donor_goal_alignment": (dash.donor_goal_alignment, dash.DONOR_GOAL_ALIGNMENT_SQL),
    "donor_concentration_by_country": (dash.donor_concentration_by_country, dash.DONOR_CONCENTRATION_BY_COUNTRY_SQL),
    "donor_country_funding": (dash.donor_country_funding, dash.DONOR_COUNTRY_FUNDING_SQL),
    "donor_retention": (dash.donor_retention, dash.DONOR_RETENTION_SQL),
    "cell_funding": (ix.cell_funding, ix.CELL_FUNDING_SQL),
    "marginal_totals": (ix.marginal_totals, ix.MARGINAL_TOTALS_SQL),
    "adequacy_index": (ix.adequacy_index, ix.ADEQUACY_INDEX_SQL),
    "adequacy_summary": (ix.adequacy_summary, ix.ADEQUACY_SUMMARY_SQL),
    "highest_burden": (ix.highest_burden, ix.HIGHEST_BURDEN_SQL),
    "adequacy_view": (ix.adequacy_view, ix.ADEQUACY_VIEW_SQL),
    "goal_adequacy_index": (ix.goal_adequacy_index, ix.GOAL_ADEQUACY_INDEX_SQL),
    "adequacy_trend": (ix.adequacy_trend, ix.ADEQUACY_TREND_SQL),
    "burden_rank_in_sector": (ix.burden_rank_in_sector, ix.BURDEN_RANK_IN_SECTOR_SQL),
    "underserved_sectors_by_country": (ix.underserved_sectors_by_country, ix.UNDERSERVED_SECTORS_BY_COUNTRY_SQL),
    "consolidate_grants": (con.consolidate_grants, con.CONSOLIDATE_GRANTS_SQL),
    "funding_vintages": (con.funding_vintages, con.FUNDING_VINTAGES_SQL),
    "grant_revisions": (con.grant_revisions, con.GRANT_REVISIONS_SQL),
    "search_grants": (con.search_grants, con.SEARCH_GRANTS_SQL),
    "allocate_budget": (ix.allocate_budget, ix.ALLOCATE_BUDGET_SQL),
    "suggest_goal_mappings": (fields.suggest_goal_mappings, fields.SUGGEST_GOAL_MAPPINGS_SQL),
    "similar_donors": (dash.similar_donors, dash.SIMILAR_DONORS_SQL),
    "unusual_amounts": (dash.unusual_amounts, dash.UNUSUAL_AMOUNTS_SQL),
    "filter_cube": (dash.filter_cube, dash.FILTER_CUBE_SQL),
    "suggest_country_codes": (fields.suggest_country_codes, fields.SUGGEST_COUNTRY_CODES_SQL),
    "funding_shortfall": (ix.funding_shortfall, ix.FUNDING_SHORTFALL_SQL),
    "publish_run_report": (run_report.publish_run_report, run_report.PUBLISH_RUN_REPORT_SQL),
    "regional_adequacy_index": (ix.regional_adequacy_index, ix.REGIONAL_ADEQUACY_INDEX_SQL),
}

ORDERED = {"adequacy_index", "adequacy_index_published", "unmatched_countries", "duration_histogram",
           "regional_adequacy_index"}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    diffs = compare(rows_of_spark(job(spark, sf001)), rows_of_duckdb(duck_sf001, sql), ordered=name in ORDERED)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    diffs = compare(rows_of_spark(job(spark, odd_dir)), rows_of_duckdb(duck_odd, sql), ordered=name in ORDERED)
    assert not diffs, "\n".join(diffs)
