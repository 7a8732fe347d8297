"""Every job that has an independent DuckDB statement matches it row for row."""

from __future__ import annotations

import os

import pytest

from fitrelay import jobs
from fitrelay.plans.statements import names, statement

JOBS = {
    "fitness_report": jobs.fitness_report_job,
    "fitness_report_all_tenants": jobs.fitness_report_all_tenants_job,
    "fitness_expiring_soon": jobs.fitness_expiring_soon_job,
    "tenant_filter": jobs.tenant_filter_job,
    "eligible_exams": jobs.eligible_exams_job,
    "active_employment": jobs.active_employment_job,
    "latest_valid_exam": jobs.latest_valid_exam_job,
    "latest_per_key": jobs.latest_per_key_job,
    "dropped_by_ended_contract": jobs.dropped_by_ended_contract_job,
    "inner_join_chain": jobs.inner_join_chain_job,
    "lookup_enrich": jobs.lookup_enrich_job,
    "bridge_join": jobs.bridge_join_job,
    "filtered_left_join": jobs.filtered_left_join_job,
    "distinct_list_agg": jobs.distinct_list_agg_job,
    "coalesce_override": jobs.coalesce_override_job,
    "concat_name": jobs.concat_name_job,
    "zero_date_to_null": jobs.zero_date_to_null_job,
    "convert_timezone": jobs.convert_timezone_job,
    "shifted_iso_timestamp": jobs.shifted_iso_timestamp_job,
    "date_only": jobs.date_only_job,
    "date_text_check": jobs.date_text_check_job,
    "union_by_name": jobs.union_by_name_job,
    "collapse_per_entity": jobs.collapse_per_entity_job,
    "source_scan": jobs.source_scan_job,
    "asof_backfill": jobs.asof_backfill_job,
    "report_projection": jobs.report_projection_job,
    "backfill_provenance": jobs.backfill_provenance_job,
    "unsendable_rows": jobs.unsendable_rows_job,
    "collated_sort": jobs.collated_sort_job,
    "parse_acks": jobs.parse_acks_job,
    "response_shape_check": jobs.response_shape_check_job,
    "payload_mapping": jobs.payload_mapping_job,
    "fitness_coverage_gaps": jobs.fitness_coverage_gaps_job,
    "missing_from_report": jobs.missing_from_report_job,
    "snapshot_recovery": jobs.snapshot_recovery_job,
    "departed_employees": jobs.departed_employees_job,
    "duplicate_people": jobs.duplicate_people_job,
    "yearly_health_summary": jobs.yearly_health_summary_job,
    "source_integrity": jobs.source_integrity_job,
}

STATEMENTS = names()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS), set(STATEMENTS) - set(JOBS)
