"""Reference SQL of the queries, for DuckDB over the raw tables registered as views under their names.

Each query's SQL is its own file in ``sql/``: shared common table expressions
(stage one, stage two, weekly bands and a few audit groups) followed by the
query's final SELECT.  The SQL restates each result independently of the
Spark plans (window counts over joined rows, ASOF joins for the gap fill),
so comparing both is a real check.  Approximate reports have no entry.
"""

from __future__ import annotations

from importlib import resources

STAGE_ONE = ("stage_one",)
AUDIT = STAGE_ONE + ("null_drops",)
STAGE_TWO = STAGE_ONE + ("stage_two",)
VALIDATION = STAGE_TWO + ("validation_rules",)
BANDS = STAGE_TWO + ("weekly_bands",)
BANDS_LONG = BANDS + ("bands_long",)
LOOKUP = BANDS + ("curve_lookup",)

# Query name -> (expression groups it needs, file of its final SELECT).
ORACLE_FILES: dict[str, tuple[tuple[str, ...], str]] = {
    "build_measurements": (STAGE_ONE, "build_measurements"),
    "normalise_stage": (STAGE_ONE, "build_measurements"),
    "stage_tables": (STAGE_ONE, "build_measurements"),
    "stream_measurements": (STAGE_ONE, "build_measurements"),
    "birth_measurements": (STAGE_ONE, "birth_measurements"),
    "union_measurements": (STAGE_ONE, "union_measurements"),
    "build_patients": (STAGE_ONE, "build_patients"),
    "enrich_patients": (STAGE_ONE, "enrich_patients"),
    "join_visit_context": (STAGE_ONE, "join_visit_context"),
    "age_in_days": (STAGE_ONE, "age_in_days"),
    "extract_visits": (STAGE_ONE, "extract_visits"),
    "extract_identity": (STAGE_ONE, "extract_identity"),
    "extract_newborn_exam": (STAGE_ONE, "extract_newborn_exam"),
    "extract_hospital_stay": (STAGE_ONE, "extract_hospital_stay"),
    "extract_gestational_age": (STAGE_ONE, "extract_gestational_age"),
    "extract_identity_codes": (STAGE_ONE, "extract_identity_codes"),
    "drop_nulls_audited": (AUDIT, "drop_nulls_audited"),
    "drop_ambiguous_keys": (AUDIT, "drop_ambiguous_keys"),
    "audit_cleaning": (AUDIT, "audit_cleaning"),
    "cleaning_summary": (AUDIT, "cleaning_summary"),
    "explode_array": (STAGE_ONE, "explode_array"),
    "project_rename": (STAGE_ONE, "project_rename"),
    "parse_epoch_date": (STAGE_ONE, "parse_epoch_date"),
    "flatten_struct": ((), "flatten_struct"),
    "extract_object_id": ((), "extract_object_id"),
    "orphan_code_docs": (STAGE_ONE, "orphan_code_docs"),
    "scan_documents": ((), "scan_documents"),
    "sentinel_to_null": ((), "sentinel_to_null"),
    "coerce_integer": (STAGE_ONE, "coerce_integer"),
    "scan_workbooks": (STAGE_ONE, "scan_workbooks"),
    "sheet_duplicate_keys": (STAGE_ONE, "sheet_duplicate_keys"),
    "filter_valid_measurements": (STAGE_TWO, "filter_valid_measurements"),
    "filter_eligible_patients": (STAGE_TWO, "filter_eligible_patients"),
    "validate_cohort": (STAGE_TWO, "validate_cohort"),
    "drop_orphan_measurements": (STAGE_TWO, "drop_orphan_measurements"),
    "flag_by_existence": (STAGE_TWO, "flag_by_existence"),
    "audit_validation": (VALIDATION, "audit_validation"),
    "rejection_counts": (VALIDATION, "rejection_counts"),
    "weekly_mean": (STAGE_TWO, "weekly_mean"),
    "densify_weeks": (STAGE_TWO, "densify_weeks"),
    "interpolate_linear": (STAGE_TWO, "interpolate_linear"),
    "renumber_visits": (STAGE_TWO, "renumber_visits"),
    "weekly_series": (STAGE_TWO, "weekly_series"),
    "grams_to_kg": (STAGE_TWO, "grams_to_kg"),
    "week_bucket": (STAGE_ONE, "week_bucket"),
    "scan_curves": (STAGE_TWO, "scan_curves"),
    "outlier_fences": (STAGE_TWO, "outlier_fences"),
    "patient_flags": (STAGE_TWO, "patient_flags"),
    "flag_rciu": (STAGE_TWO, "flag_rciu"),
    "flag_rceu": (STAGE_TWO, "flag_rceu"),
    "restriction_prevalence_by_site": (STAGE_TWO, "restriction_prevalence_by_site"),
    "feeding_by_restriction": (STAGE_TWO, "feeding_by_restriction"),
    "classify_band": (STAGE_TWO, "classify_band"),
    "attach_bands": (BANDS, "attach_bands"),
    "sort_series": (BANDS, "sort_series"),
    "annotate_stage": (BANDS, "sort_series"),
    "annotate_bands": (BANDS_LONG, "annotate_bands"),
    "bands_at_term_week": (BANDS_LONG, "bands_at_term_week"),
    "band_distribution": (BANDS_LONG, "band_distribution"),
    "route_curve_standard": (BANDS, "route_curve_standard"),
    "lookup_curve": (LOOKUP, "lookup_curve"),
    "missing_curve_days": (LOOKUP, "missing_curve_days"),
    "bands_in_curve_gaps": (STAGE_TWO, "bands_in_curve_gaps"),
    "patient_growth_summary": (STAGE_TWO, "patient_growth_summary"),
    "weekly_growth_velocity": (STAGE_TWO, "weekly_growth_velocity"),
    "patient_attrition": (STAGE_TWO, "patient_attrition"),
    "bands_with_fences": (BANDS_LONG, "bands_with_fences"),
    "screened_weekly_series": (STAGE_TWO, "screened_weekly_series"),
}


def _read(name: str) -> str:
    return resources.files("neogrowth.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def oracle_sql_for(name: str) -> str:
    """The DuckDB SQL of one query."""
    groups, final = ORACLE_FILES[name]
    body = _strip_comments(_read(final))
    if not groups:
        return body
    ctes = ",\n".join(_strip_comments(_read(g)) for g in groups)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL for every query that has reference SQL."""
    return {name: oracle_sql_for(name) for name in ORACLE_FILES}
