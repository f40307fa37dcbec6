"""Stage 2 validation: measurement rules, eligible patients, the validation audit and rule counts.

One pass, not a fixed point: removing measurements never re-tests patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.operators.keys import flag_by_existence

# Clinical limits of a usable measurement.  Ages are corrected ages in days;
# every limit is exclusive except the age, which is inclusive.
MIN_AGE_DAYS = 171
MIN_WEIGHT_G = 500
MIN_HEAD_CM = 15
MIN_LENGTH_CM = 25

BIRTH_VISIT = 0
ADMISSION_VISIT = 1

# The visits that decide on eligibility.
KEY_VISITS = (BIRTH_VISIT, ADMISSION_VISIT)

# Source names in the validation audit.
PATIENT_SOURCE = "patients"
MEASUREMENT_SOURCE = "measurements"


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


# Measurement rule names, in reporting order.
MEASUREMENT_RULES = ["age_below_171", "age_null", "weight_null", "head_null", "length_null",
                     "weight_le_500", "head_le_15", "length_le_25"]


def measurement_rules() -> list[tuple[str, Column]]:
    """Named measurement rules, in reporting order; each is a condition that must hold (null counts as failing)."""
    age, weight = F.col("AC_EG_Dias"), F.col("AC_Peso")
    head, length = F.col("AC_PC"), F.col("AC_Talla")
    conditions = [
        age >= F.lit(MIN_AGE_DAYS),
        age.isNotNull(),
        _present(weight),
        _present(head),
        _present(length),
        _present(weight) & (weight > F.lit(MIN_WEIGHT_G)),
        _present(head) & (head > F.lit(MIN_HEAD_CM)),
        _present(length) & (length > F.lit(MIN_LENGTH_CM)),
    ]
    return list(zip(MEASUREMENT_RULES, conditions))


NO_PATIENT_RULE = "no_patient"
PATIENT_RULES = ["sex_is_3", "no_valid_birth", "no_valid_admission"]
ALL_RULES = ([(PATIENT_SOURCE, r) for r in PATIENT_RULES]
             + [(MEASUREMENT_SOURCE, r) for r in MEASUREMENT_RULES]
             + [(MEASUREMENT_SOURCE, NO_PATIENT_RULE)])


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_valid_measurement() -> Column:
    """True when a measurement passes all eight rules; never null."""
    result = None
    for _, condition in measurement_rules():
        result = _holds(condition) if result is None else result & _holds(condition)
    return result


def filter_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Measurements passing all eight age and value rules; repeated rows stay."""
    return measurements.filter(is_valid_measurement())


def existence_flags(patients: DataFrame, valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per patient: whether some valid measurement exists at birth (visit 0) and at admission (visit 1)."""
    visits = valid.filter(F.col("AC_Num").isin(BIRTH_VISIT, ADMISSION_VISIT))
    return flag_by_existence(patients, visits, "Paciente_ID", {
        "has_valid_birth": F.col("AC_Num") == BIRTH_VISIT,
        "has_valid_admission": F.col("AC_Num") == ADMISSION_VISIT,
    }, carry)


def patient_rule_failures() -> list[tuple[str, Column]]:
    """Patient rules as failure conditions over a patient row joined with its existence flags."""
    return [
        ("sex_is_3", F.col("Iden_Sexo").eqNullSafe(F.lit(3))),
        ("no_valid_birth", ~F.col("has_valid_birth")),
        ("no_valid_admission", ~F.col("has_valid_admission")),
    ]


def filter_eligible_patients(patients: DataFrame, valid: DataFrame) -> DataFrame:
    """Patients whose sex is not 3 (null and other codes pass) with both a valid birth and a valid admission measurement.

    Of ``valid`` only the rows of ``KEY_VISITS`` matter.
    """
    visits = valid.filter(F.col("AC_Num").isin(*KEY_VISITS)).groupBy("Paciente_ID")
    both = visits.agg(F.min("AC_Num").alias("first"), F.max("AC_Num").alias("last")).filter("first < last")
    return patients.filter(~F.col("Iden_Sexo").eqNullSafe(F.lit(3))).join(both, "Paciente_ID", "left_semi").select(*patients.columns)


def drop_orphan_measurements(valid: DataFrame, eligible: DataFrame) -> DataFrame:
    """Valid measurements whose patient is not eligible (or absent from the patient table)."""
    return valid.join(eligible.select("Paciente_ID"), "Paciente_ID", "left_anti").select(*valid.columns)


def cohort_measurements(valid: DataFrame, eligible: DataFrame) -> DataFrame:
    """Valid measurements of eligible patients; repeats kept."""
    return valid.join(eligible.select("Paciente_ID"), "Paciente_ID", "left_semi")


def validation_audit(measurements: DataFrame, patients: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every failing (row, rule) pair: ``source_table, rule, Paciente_ID, AC_Num`` (AC_Num null for patient rows).

    Rules are evaluated on the unfiltered inputs, so a row appears once per
    rule it fails and repeated rows repeat.  Measurements that fail none, which
    are most, go before the rules are listed.
    """
    patient_rows = existence_flags(patients, filter_valid_measurements(measurements), ["Iden_Sexo"])
    patient_fails = F.array(*[F.when(_holds(cond), F.lit(name)) for name, cond in patient_rule_failures()])
    by_patient = patient_rows.select(
        F.lit(PATIENT_SOURCE).alias("source_table"), F.explode(patient_fails).alias("rule"),
        "Paciente_ID", F.lit(None).cast("long").alias("AC_Num"))

    marked = measurements.join(
        eligible.select("Paciente_ID", F.lit(True).alias("_eligible")), "Paciente_ID", "left")
    rules = measurement_rules() + [(NO_PATIENT_RULE, F.col("_eligible"))]
    measurement_fails = F.array(*[F.when(~_holds(cond), F.lit(name)) for name, cond in rules])
    by_measurement = marked.filter(~(is_valid_measurement() & _holds(F.col("_eligible")))).select(
        F.lit(MEASUREMENT_SOURCE).alias("source_table"), F.explode(measurement_fails).alias("rule"),
        "Paciente_ID", "AC_Num")
    return by_patient.unionByName(by_measurement).filter(F.col("rule").isNotNull())


def rule_counts(audit: DataFrame) -> DataFrame:
    """Failing rows per rule, one row for each of the twelve rules (zero when none fail)."""
    counts = audit.agg(*[F.count_if(F.col("rule") == F.lit(rule)).alias(rule) for _, rule in ALL_RULES])
    stacked = ", ".join(f"'{src}', '{rule}', `{rule}`" for src, rule in ALL_RULES)
    return counts.selectExpr(f"stack({len(ALL_RULES)}, {stacked}) as (source_table, rule, failed)")
