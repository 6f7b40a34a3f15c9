"""Named queries over a folder of input tables (one Parquet file per table).

Every query is a function ``(spark, folder) -> DataFrame``. Queries that
run a writing job put their output in a fresh folder under the shared work
folder (``spark.checkpoint.dir``) and return what was written, read back.
Some queries ship a DuckDB statement over the same tables as an independent
statement of their result; :func:`query_sql` lists them.
"""

from __future__ import annotations



def query_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for the queries whose result SQL can state exactly."""
    from claimlens.catalog import analyses as A
    from claimlens.catalog import claims as C
    from claimlens.catalog import distributions as D
    from claimlens.catalog import matrices as M
    from claimlens.catalog import quality as Q

    return {
        "curate_claims": C.CURATED_CLAIMS_SQL,
        "standardize_claims": C.STANDARDIZE_CLAIMS_SQL,
        "standardize_transactions": C.STANDARDIZE_TRANSACTIONS_SQL,
        "claim_costs": C.CLAIM_COSTS_SQL,
        "attach_costs": C.ATTACH_COSTS_SQL,
        "costed_claims": C.COSTED_CLAIMS_SQL,
        "dedupe_claims": C.DEDUPE_CLAIMS_SQL,
        "merge_curated_claims": C.CURATED_CLAIMS_SQL,
        "top_risk_providers_from_raw": C.TOP_RISK_PROVIDERS_FROM_RAW_SQL,
        "curate_claims_partitioned": C.CURATED_BY_MONTH_SQL,
        "duplicate_claim_ids": Q.DUPLICATE_CLAIM_IDS_SQL,
        "cost_report": C.COST_REPORT_SQL,
        "cost_by_service_month": C.COST_BY_SERVICE_MONTH_SQL,
        "claim_status_summary": C.CLAIM_STATUS_SUMMARY_SQL,
        "specialty_costs": C.SPECIALTY_COSTS_SQL,
        "late_arriving_claims": C.LATE_ARRIVING_CLAIMS_SQL,
        "care_episodes": A.CARE_EPISODES_SQL,
        "provider_month_trend": A.PROVIDER_MONTH_TREND_SQL,
        "incurred_cost_estimate": A.INCURRED_COST_ESTIMATE_SQL,
        "provider_cost_index": A.PROVIDER_COST_INDEX_SQL,
        "double_billed_services": A.DOUBLE_BILLED_SERVICES_SQL,
        "overpriced_charges": A.OVERPRICED_CHARGES_SQL,
        "cost_summary": D.COST_SUMMARY_SQL,
        "cost_histogram": D.COST_HISTOGRAM_SQL,
        "high_cost_histogram": D.HIGH_COST_HISTOGRAM_SQL,
        "flag_upper_tail": D.FLAG_UPPER_TAIL_SQL,
        "provider_risk_indicators": C.PROVIDER_RISK_INDICATORS_SQL,
        "cost_concentration": D.COST_CONCENTRATION_SQL,
        "cost_kpi_job": C.RANKED_PROVIDER_KPIS_SQL,
        "provider_kpis": C.PROVIDER_KPIS_SQL,
        "providers_by_cost": C.RANKED_PROVIDER_KPIS_SQL,
        "flag_high_cost": C.FLAGGED_CLAIMS_SQL,
        "high_cost_claims": C.HIGH_COST_CLAIMS_SQL,
        "provider_risk_scores": C.PROVIDER_RISK_SCORES_SQL,
        "provider_summary": C.PROVIDER_SUMMARY_SQL,
        "patient_costs": C.PATIENT_COSTS_SQL,
        "top_providers": C.TOP_PROVIDERS_SQL,
        "top_risk_providers": C.TOP_RISK_PROVIDERS_SQL,
        "top_patients": C.TOP_PATIENTS_SQL,
        "flagged_claims_preview": C.FLAGGED_PREVIEW_SQL,
        "matrix_multiply": M.MATRIX_MULTIPLY_SQL,
        "contraction_pairs": M.CONTRACTION_PAIRS_SQL,
        "combine_repeated_entries": M.COMBINE_REPEATED_ENTRIES_SQL,
        "sorted_entries": M.SORTED_ENTRIES_SQL,
        "column_means": M.COLUMN_MEANS_SQL,
        "attach_column_means": M.ATTACH_COLUMN_MEANS_SQL,
        "center_columns": M.CENTER_COLUMNS_SQL,
        "row_entry_pairs": M.ROW_ENTRY_PAIRS_SQL,
        "covariance_matrix": M.COVARIANCE_MATRIX_SQL,
        "gram_matrix": M.GRAM_MATRIX_SQL,
        "transpose_times_vector": M.TRANSPOSE_TIMES_VECTOR_SQL,
        "attach_targets": M.ATTACH_TARGETS_SQL,
        "normal_equations": M.NORMAL_EQUATIONS_SQL,
        "enforce_claim_schema": Q.ENFORCE_CLAIM_SCHEMA_SQL,
        "quarantine_bad_amounts": Q.QUARANTINE_BAD_AMOUNTS_SQL,
        "unmatched_transactions": Q.UNMATCHED_TRANSACTIONS_SQL,
        "unknown_provider_claims": Q.UNKNOWN_PROVIDER_CLAIMS_SQL,
        "parse_coordinate_lines": M.PARSE_COORDINATE_LINES_SQL,
        "validate_coordinate_lines": M.VALIDATE_COORDINATE_LINES_SQL,
        "covariance_from_lines": M.COVARIANCE_FROM_LINES_SQL,
        "matrix_multiply_from_lines": M.MATRIX_MULTIPLY_FROM_LINES_SQL,
    }
