"""Each landing job against an independent DuckDB statement of its answer.

Runs at sf0.01 and on the small copy of the tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from oddpairs.plans import landing
from oddpairs.plans import landing_sql as SQL
from tests.conftest import assert_same_rows, data_dir, rows_of_duckdb, rows_of_spark

CASES = {
    "odd_occurrences_all": (landing.odd_occurrences_all, SQL.ODD_OCCURRENCES_ALL_SQL),
    "signed_key_odd_pairs": (landing.signed_key_odd_pairs, SQL.SIGNED_KEY_ODD_PAIRS_SQL),
    "parse_pairs_lenient": (landing.parse_pairs_lenient, SQL.PARSE_PAIRS_LENIENT_SQL),
    "keep_data_lines": (landing.keep_data_lines, SQL.KEEP_DATA_LINES_SQL),
    "keep_digit_lines": (landing.keep_digit_lines, SQL.KEEP_DIGIT_LINES_SQL),
    "fill_empty_value": (landing.fill_empty_value, SQL.FILL_EMPTY_VALUE_SQL),
    "fill_empty_key": (landing.fill_empty_key, SQL.FILL_EMPTY_KEY_SQL),
    "fill_empty_fields": (landing.fill_empty_fields, SQL.FILL_EMPTY_FIELDS_SQL),
    "split_fields": (landing.split_fields, SQL.SPLIT_FIELDS_SQL),
    "detect_delimiter": (landing.detect_delimiter, SQL.DETECT_DELIMITER_SQL),
    "int_or_zero": (landing.int_or_zero, SQL.INT_OR_ZERO_SQL),
    "rejected_line_report": (landing.rejected_line_report, SQL.REJECTED_LINE_REPORT_SQL),
    "reject_summary_by_object": (landing.reject_summary_by_object, SQL.REJECT_SUMMARY_BY_OBJECT_SQL),
    "parse_mode_differences": (landing.parse_mode_differences, SQL.PARSE_MODE_DIFFERENCES_SQL),
    "quarantine_parse": (landing.quarantine_parse, SQL.QUARANTINE_PARSE_SQL),
    "odd_occurrences_quarantined": (landing.odd_occurrences_quarantined, SQL.ODD_OCCURRENCES_QUARANTINED_SQL),
    "pair_counts": (landing.pair_counts, SQL.PAIR_COUNTS_SQL),
    "odd_pairs": (landing.odd_pairs, SQL.ODD_PAIRS_SQL),
    "values_by_key": (landing.values_by_key, SQL.VALUES_BY_KEY_SQL),
    "value_histogram": (landing.value_histogram, SQL.VALUE_HISTOGRAM_SQL),
    "odd_value_per_key": (landing.odd_value_per_key, SQL.ODD_VALUE_PER_KEY_SQL),
    "resolved_keys": (landing.resolved_keys, SQL.RESOLVED_KEYS_SQL),
    "xor_shortcut": (landing.xor_shortcut, SQL.XOR_SHORTCUT_SQL),
    "contract_audit": (landing.contract_audit, SQL.CONTRACT_AUDIT_SQL),
    "line_contract_violations": (landing.line_contract_violations, SQL.LINE_CONTRACT_VIOLATIONS_SQL),
    "null_pair_report": (landing.null_pair_report, SQL.NULL_PAIR_REPORT_SQL),
    "kv_batch_replay": (landing.kv_batch_replay, SQL.KV_BATCH_REPLAY_SQL),
    "write_single_tsv": (landing.write_single_tsv, SQL.PAIR_COUNTS_SQL),
    "write_pairs_tsv": (landing.write_pairs_tsv, SQL.RESOLVED_KEYS_SQL),
    "scan_prefix_lines": (landing.scan_prefix_lines, SQL.scan_lines_sql("landing", "batch/", False)),
    "scan_recursive_lines": (landing.scan_recursive_lines, SQL.scan_lines_sql("landing", "batch/", True)),
    "files_to_tsv": (landing.files_to_tsv, SQL.files_to_tsv_sql("landing", "batch/", False)),
    "lines_from_column": (landing.lines_from_column, SQL.LINES_FROM_COLUMN_SQL),
    "union_inputs": (landing.union_inputs, SQL.UNION_INPUTS_SQL),
    "texts_odd_pairs": (landing.texts_odd_pairs, SQL.TEXTS_ODD_PAIRS_SQL),
    "combined_odd_pairs": (landing.combined_odd_pairs, SQL.COMBINED_ODD_PAIRS_SQL),
    "hot_keys_top20": (landing.hot_keys_top20, SQL.HOT_KEYS_TOP20_SQL),
    "object_line_profile": (landing.object_line_profile, SQL.OBJECT_LINE_PROFILE_SQL),
    "mid_file_headers": (landing.mid_file_headers, SQL.MID_FILE_HEADERS_SQL),
    "extension_mismatch": (landing.extension_mismatch, SQL.EXTENSION_MISMATCH_SQL),
    "duplicate_deliveries": (landing.duplicate_deliveries, SQL.DUPLICATE_DELIVERIES_SQL),
    "listing_duplicates": (landing.listing_duplicates, SQL.LISTING_DUPLICATES_SQL),
    "empty_objects": (landing.empty_objects, SQL.EMPTY_OBJECTS_SQL),
    "skipped_hidden_objects": (landing.skipped_hidden_objects, SQL.SKIPPED_HIDDEN_OBJECTS_SQL),
    "unlisted_line_objects": (landing.unlisted_line_objects, SQL.UNLISTED_LINE_OBJECTS_SQL),
    "late_arrivals": (landing.late_arrivals, SQL.LATE_ARRIVALS_SQL),
    "arrival_volume_hourly": (landing.arrival_volume_hourly, SQL.ARRIVAL_VOLUME_HOURLY_SQL),
    "odd_pairs_per_folder": (landing.odd_pairs_per_folder, SQL.ODD_PAIRS_PER_FOLDER_SQL),
    "odd_pairs_as_of": (landing.odd_pairs_as_of, SQL.odd_pairs_as_of_sql("2026-12-01 00:00:00")),
    "parity_changelog": (landing.parity_changelog, SQL.PARITY_CHANGELOG_SQL),
    "published_changes": (landing.published_changes, SQL.PUBLISHED_CHANGES_SQL),
    "incremental_merge_published": (landing.incremental_merge_published, SQL.INCREMENTAL_MERGE_PUBLISHED_SQL),
    "mode_answer_differences": (landing.mode_answer_differences, SQL.MODE_ANSWER_DIFFERENCES_SQL),
    "strict_clean_prefix": (landing.strict_clean_prefix, SQL.STRICT_CLEAN_PREFIX_SQL),
    "odd_pairs_without_reuploads": (landing.odd_pairs_without_reuploads, SQL.ODD_PAIRS_WITHOUT_REUPLOADS_SQL),
    "odd_value_sources": (landing.odd_value_sources, SQL.ODD_VALUE_SOURCES_SQL),
    "strict_without_broken_files": (landing.strict_without_broken_files, SQL.STRICT_WITHOUT_BROKEN_FILES_SQL),
    "odd_pairs_latest_revisions": (landing.odd_pairs_latest_revisions, SQL.ODD_PAIRS_LATEST_REVISIONS_SQL),
    "hold_back_effects": (landing.hold_back_effects, SQL.HOLD_BACK_EFFECTS_SQL),
    "delivery_bursts": (landing.delivery_bursts, SQL.DELIVERY_BURSTS_SQL),
    "prefix_readiness": (landing.prefix_readiness, SQL.PREFIX_READINESS_SQL),
    "odd_value_history": (landing.odd_value_history, SQL.ODD_VALUE_HISTORY_SQL),
    "prefix_run_requests": (landing.prefix_run_requests, SQL.PREFIX_RUN_REQUESTS_SQL),
    "run_request_outputs": (landing.run_request_outputs, SQL.RUN_REQUEST_OUTPUTS_SQL),
    "prefix_run_status": (landing.prefix_run_status, SQL.PREFIX_RUN_STATUS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duckdb(sql, tables))
