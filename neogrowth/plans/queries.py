"""Every job and report as a function of ``(spark, tables_folder)`` returning a DataFrame.

``tables_folder`` holds the raw inputs (``patient_docs``, ``code_docs``,
``feeding_sheet``, ``curve_zscores``, ``curve_percentiles``).  Most functions
build a lazy plan from them; the stage jobs, ``stage_tables`` and the
measurement stream write their tables under the session's shared folder and
return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.functions.bands import FENCED_THRESHOLDS
from neogrowth.functions.bands import outlier_fences as fences
from neogrowth.functions.dates import epoch_millis_text, parse_epoch_date as parse_date
from neogrowth.functions.numbers import grams_to_kg as to_kg
from neogrowth.functions.numbers import week_bucket as week_of, week_start_day
from neogrowth.operators.regression import grouped_regression
from neogrowth.plans import annotate, charts, gaps, normalise, outliers, reports, retention, validate
from neogrowth.plans.jobs import read_weekly_bands, run_annotate_stage, run_normalise_stage
from neogrowth.plans.pipeline import Pipeline
from neogrowth.session import job_folder
from neogrowth.sources.curves import curve_catalogue
from neogrowth.sources.inputs import file_status, load_inputs, table_path
from neogrowth.sources.schemas import SHEET_VARIABLES
from neogrowth.sources.staging import write_stage_tables
from neogrowth.sources.workbooks import sheet_without_sentinels, typed_keys, typed_sheet
from neogrowth.streaming.measurements import run_measurement_stream


def _p(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline(spark, folder)


# ---------------------------------------------------------------- sources

def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Patient documents with the declared nested schema (code documents load the same way)."""
    return load_inputs(spark, folder).patient_docs


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feeding-sheet rows: integer keys, double variables, bad cells null."""
    return typed_sheet(load_inputs(spark, folder).feeding_sheet)


def scan_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The curve catalogue: one row per standard, sex, measure and day."""
    return _p(spark, folder).catalogue


def stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write measurements and enriched patients to Parquet folders and return the reloaded measurements."""
    p = _p(spark, folder)
    reloaded = _saved(spark, "stage_tables", folder, measurements=p.measurements, patients_enriched=p.patients_enriched)
    return reloaded["measurements"]


def stream_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement rows appended by the streaming job over the patient-document exports of ``folder``.

    Each call streams into a fresh run folder, so its result never mixes with
    rows a previous version of the job appended; resuming a stopped stream is
    done by calling ``run_measurement_stream`` again on the same folders.
    """
    out = f"{job_folder(spark, 'stream_measurements', folder)}/{uuid.uuid4().hex}"
    source, glob = table_path(spark, folder, "patient_docs"), "*.parquet"
    if file_status(spark, source) == "file":  # a stream watches a folder
        source, _, glob = source.rpartition("/")
    run_measurement_stream(spark, source, f"{out}/sink", f"{out}/checkpoints", glob)
    return spark.read.parquet(f"{out}/sink/measurements")


# ---------------------------------------------------------------- documents

def extract_object_id(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids of patient documents ('patients') and code documents ('codes')."""
    inputs = load_inputs(spark, folder)
    return (inputs.patient_docs.select(F.lit("patients").alias("source"), "Paciente_ID")
            .unionByName(inputs.code_docs.select(F.lit("codes").alias("source"), "Paciente_ID")))


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Newborn-exam fields as columns, one row per patient document."""
    return load_inputs(spark, folder).patient_docs.select("Paciente_ID", "ExamenRecienNacido.*")


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visit element; an empty or missing list gives one all-null row."""
    rows = normalise.visit_elements(load_inputs(spark, folder).patient_docs)
    v = F.col("visit")
    return rows.select("Paciente_ID", F.col("pos").cast("long").alias("pos"), v.getField("V_id").alias("V_id"),
                       epoch_millis_text(v.getField("AN_timestamp")).alias("AN_timestamp_text"),
                       v.getField("AN_Talla").alias("AN_Talla"), v.getField("AN_Peso").alias("AN_Peso"),
                       v.getField("AN_PC").alias("AN_PC"))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Visit fields under the curated names, unfiltered."""
    docs = load_inputs(spark, folder).patient_docs
    v = F.col("visit")
    return docs.select("Paciente_ID", F.explode("Antropometria").alias("visit")).select(
        "Paciente_ID", v.getField("V_id").alias("AC_Num"), v.getField("AN_Talla").alias("AC_Talla"),
        v.getField("AN_Peso").alias("AC_Peso"), v.getField("AN_PC").alias("AC_PC"))


def parse_epoch_date(spark: SparkSession, folder: str) -> DataFrame:
    """Birth dates and visit dates with their raw epoch text and parsed timestamp."""
    docs = load_inputs(spark, folder).patient_docs
    birth_raw = epoch_millis_text(F.col("Identificacion").getField("Iden_FechaParto"))
    births = docs.select("Paciente_ID", F.lit("Iden_FechaParto").alias("field"),
                         F.lit(None).cast("long").alias("pos"), birth_raw.alias("raw"))
    visits = docs.select("Paciente_ID", F.posexplode("Antropometria").alias("pos", "visit")).select(
        "Paciente_ID", F.lit("AN_timestamp").alias("field"), F.col("pos").cast("long").alias("pos"),
        epoch_millis_text(F.col("visit").getField("AN_timestamp")).alias("raw"))
    rows = births.unionByName(visits)
    return rows.withColumn("ts", parse_date(F.col("raw")))


def _saved(spark: SparkSession, job: str, folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """``tables`` written to the job's own folder and read back."""
    out = job_folder(spark, job, folder)
    return {name: spark.read.parquet(path) for name, path in write_stage_tables(tables, out).items()}


def _audited(spark: SparkSession, job: str, folder: str, pair: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The complete records; the dropped ones are written to the job's cleaning audit."""
    kept, dropped = pair
    _saved(spark, job, folder, cleaning_audit=dropped)
    return kept


def extract_newborn_exam(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_newborn_exam", folder, normalise.extract_newborn_exam(load_inputs(spark, folder).patient_docs))


def extract_hospital_stay(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_hospital_stay", folder, normalise.extract_hospital_stay(load_inputs(spark, folder).patient_docs))


def extract_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_visits", folder, normalise.extract_visits(load_inputs(spark, folder).patient_docs))


def extract_gestational_age(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_gestational_age", folder, normalise.extract_gestational_age(load_inputs(spark, folder).patient_docs))


def extract_identity(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_identity", folder, normalise.extract_identity(load_inputs(spark, folder).patient_docs))


def extract_identity_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _audited(spark, "extract_identity_codes", folder, normalise.extract_identity_codes(load_inputs(spark, folder).code_docs))


# ---------------------------------------------------------------- sheet cells

def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet cells with the null sentinel replaced by null."""
    return sheet_without_sentinels(load_inputs(spark, folder).feeding_sheet)


def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet business keys as integers, truncated toward zero."""
    return typed_keys(load_inputs(spark, folder).feeding_sheet)


# ---------------------------------------------------------------- stage 1

def join_visit_context(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.join_visit_context(load_inputs(spark, folder).patient_docs)


def age_in_days(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.visit_ages(load_inputs(spark, folder).patient_docs)


def birth_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.birth_measurements(load_inputs(spark, folder).patient_docs)


def union_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.union_measurements(load_inputs(spark, folder).patient_docs)


def build_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).measurements


def build_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).patients


def enrich_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).patients_enriched


def drop_nulls_audited(spark: SparkSession, folder: str) -> DataFrame:
    inputs = load_inputs(spark, folder)
    return normalise.dropped_for_nulls(inputs.patient_docs, inputs.code_docs)


def drop_ambiguous_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).key_drops


def audit_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "audit_cleaning", folder, cleaning_audit=_p(spark, folder).cleaning_audit)["cleaning_audit"]


def normalise_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run stage 1 (writing its four tables) and return the written measurements."""
    out = job_folder(spark, "normalise_stage", folder)
    paths = run_normalise_stage(spark, folder, out)
    return spark.read.parquet(paths["measurements"])


# ---------------------------------------------------------------- stage 2

def filter_valid_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).valid


def flag_by_existence(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return validate.existence_flags(p.patients_enriched, p.valid)


def filter_eligible_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).eligible


def drop_orphan_measurements(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return validate.drop_orphan_measurements(p.valid, p.eligible)


def validate_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements of eligible patients; the patients, the audit and the rule counts are written beside them."""
    p = _p(spark, folder)
    audit = _saved(spark, "validate_cohort", folder, validation_audit=p.validation_audit)["validation_audit"]
    tables = {"measurements": p.cohort, "patients": p.eligible, "rule_counts": validate.rule_counts(audit)}
    return _saved(spark, "validate_cohort", folder, **tables)["measurements"]


def audit_validation(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "audit_validation", folder, validation_audit=_p(spark, folder).validation_audit)["validation_audit"]


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = validate.rule_counts(_p(spark, folder).validation_audit)
    return _saved(spark, "rejection_counts", folder, rule_counts=counts)["rule_counts"]


def flag_rciu(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).patient_flags.select("Paciente_ID", "RCIU_Peso", "RCIU_Talla", "RCIU_PC")


def flag_rceu(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).patient_flags.select("Paciente_ID", "RCEU_Peso", "RCEU_Talla", "RCEU_PC")


def patient_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "patient_flags", folder, patient_flags=_p(spark, folder).patient_flags)["patient_flags"]


def week_bucket(spark: SparkSession, folder: str) -> DataFrame:
    m = _p(spark, folder).measurements.filter(F.col("AC_EG_Dias").isNotNull())
    week = week_of(F.col("AC_EG_Dias"))
    return m.select("Paciente_ID", "AC_Num", "AC_EG_Dias", week.alias("Semana"),
                    week_start_day(week).alias("Semana_Dias"))


def weekly_mean(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.weekly_mean(_p(spark, folder).cohort)


def densify_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weekly_grid.select("Paciente_ID", "Semana", "observed")


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    grid = _p(spark, folder).weekly_grid
    return grid.filter(~F.col("observed")).select("Paciente_ID", "Semana", *annotate.SERIES_VALUES)


def renumber_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weekly_series.select("Paciente_ID", "Semana", "AC_Num")


def weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weekly_series


def grams_to_kg(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weekly_series.select("Paciente_ID", "Semana", to_kg(F.col("AC_Peso")).alias("AC_Peso"))


def route_curve_standard(spark: SparkSession, folder: str) -> DataFrame:
    s = _p(spark, folder).series_with_sex
    return s.select("Paciente_ID", "Semana", "AC_EG_Dias",
                    annotate.curve_standard(F.col("AC_EG_Dias")).alias("standard"), F.col("_sex").alias("sex"))


def lookup_curve(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.curve_lookup_long(_p(spark, folder).banded).drop("AC_EG_Dias", "sex")


def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    cat = _p(spark, folder).catalogue.filter(F.col("des_0").isNotNull() & F.col("des_1").isNotNull())
    low, high = fences(F.col("des_0"), F.col("des_1"))
    return cat.select("standard", "sex", "measure", "days", low.alias("outlier_neg"), high.alias("outlier_pos"))


def classify_band(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return annotate.classify_measurements(p.cohort, p.eligible, p.catalogue)


def annotate_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).bands_long


def attach_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weekly_bands


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return annotate.sorted_bands(p.valid, p.eligible, p.catalogue)


def annotate_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run both stages (writing all tables) and return the written weekly bands in order."""
    stage1 = job_folder(spark, "annotate_stage_inputs", folder)
    run_normalise_stage(spark, folder, stage1)
    inputs = load_inputs(spark, folder)
    catalogue = curve_catalogue(inputs.curve_zscores, inputs.curve_percentiles)
    out = job_folder(spark, "annotate_stage", folder)
    run_annotate_stage(spark, stage1, catalogue, out)
    return read_weekly_bands(spark, out)


# ---------------------------------------------------------------- reports

def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.band_distribution(_p(spark, folder).banded)


def restriction_prevalence_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restriction_prevalence_by_site(_p(spark, folder).patient_flags)


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cleaning_summary(_p(spark, folder).cleaning_audit)


def missing_curve_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_curve_days(annotate.curve_lookup_long(_p(spark, folder).banded))


def bands_in_curve_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The likely bands of weekly points on days that a curve file lacks."""
    p = _p(spark, folder)
    return gaps.bands_in_curve_gaps(p.banded, p.catalogue)


def patient_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    grid = annotate.series_from_grid(_p(spark, folder).weekly_grid, "observed", "measurements")
    return reports.patient_growth_summary(grid)


def bands_at_term_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bands_at_term_week(annotate.annotate_bands_long(_p(spark, folder).banded_week(reports.TERM_WEEK)))


def feeding_by_restriction(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feeding_by_restriction(_p(spark, folder).patient_flags)


def cohort_percentile_curves(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_percentile_curves(_p(spark, folder).banded)


def sheet_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return reports.sheet_duplicate_keys(p.sheet, p.patients)


def weekly_growth_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Weight (g/kg/day), length and head (cm/week) velocity between consecutive weeks of each patient."""
    return reports.weekly_growth_velocity(_p(spark, folder).weekly_series)


def orphan_code_docs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = load_inputs(spark, folder)
    return reports.orphan_code_docs(inputs.code_docs, inputs.patient_docs)


def _birth_scores(p: Pipeline) -> DataFrame:
    return annotate.zscores_at_birth(normalise.birth_measurements(p.docs, carry=["Iden_Sexo"]), p.catalogue)


def zscore_at_birth(spark: SparkSession, folder: str) -> DataFrame:
    """Birth weight, length and head size of every patient as z-scores."""
    return _birth_scores(_p(spark, folder))


def zscore_change_to_term(spark: SparkSession, folder: str) -> DataFrame:
    """How far each infant rose or fell against the Fenton curves between birth and week 40."""
    p = _p(spark, folder)
    return annotate.zscore_change(p.banded.filter(F.col("Semana") == reports.TERM_WEEK), _birth_scores(p))


def bands_with_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly bands in long form, with the outlier fences as outermost lines."""
    return annotate.annotate_bands_long(_p(spark, folder).banded, thresholds=FENCED_THRESHOLDS)


def patient_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Where every patient document leaves the study, or that it is eligible; counts per step are written beside it."""
    p = _p(spark, folder)
    rows = reports.patient_attrition(p.docs, p.patient_tables.dropped, p.enriched_tables.dropped, p.patients_enriched, p.valid)
    written = _saved(spark, "patient_attrition", folder, patient_attrition=rows)["patient_attrition"]
    _saved(spark, "patient_attrition", folder, step_counts=written.groupBy("step", "reason").agg(F.count("*").alias("patients")))
    return written


def screened_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly series without implausible measurements, which are written to a quarantine table with their reason."""
    p = _p(spark, folder)
    screened = annotate.screen_measurements(p.cohort, p.eligible, p.catalogue)
    rows = _saved(spark, "screened_weekly_series", folder, screened_measurements=screened)["screened_measurements"]
    _saved(spark, "screened_weekly_series", folder, quarantine=rows.filter("reason IS NOT NULL"))
    return annotate.weekly_series(rows.filter("reason IS NULL"))


def conditional_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements that do not fit the child's own growth."""
    p = _p(spark, folder)
    return outliers.conditional_outliers(normalise.build_measurements(p.docs, carry=["Iden_Sexo"]), p.catalogue)


def cohort_growth_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The programme's own growth chart, from the plausible measurements of eligible patients with a curve sex."""
    p = _p(spark, folder)
    screened = annotate.screen_measurements(p.cohort, p.eligible, p.catalogue)
    return charts.growth_curves(screened.filter("reason IS NULL AND sex IS NOT NULL"))


def follow_up_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each site's infants still in follow-up as time passes."""
    p = _p(spark, folder)
    return retention.retention(retention.follow_up_ends(normalise.visit_spans(p.docs, retention.KEY_DATE), p.patients))


def growth_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How feeding, oxygen weaning, hospital stay, age at birth and sex go with the weight change up to term, within sites.

    The change is that of the weight z-score between birth and week 40; each effect is adjusted for the others.
    """
    p = _p(spark, folder)
    births = normalise.birth_measurements(p.docs, carry=["Iden_Sexo"])
    change = annotate.zscore_change(p.banded.filter(F.col("Semana") == reports.TERM_WEEK), annotate.zscores_at_birth(births, p.catalogue))
    ages = births.select("Paciente_ID", F.col("AC_EG_Dias").alias("gestational_age"))
    rows = (p.eligible.withColumn("girl", (F.col("Iden_Sexo") == 2).cast("int")).join(ages, "Paciente_ID")
            .join(change.filter("measure = 'AC_Peso'").select("Paciente_ID", "change"), "Paciente_ID"))
    return grouped_regression(rows, "change", [*SHEET_VARIABLES, "HD_TotalDiasHospital", "gestational_age", "girl"], "Iden_Sede")
