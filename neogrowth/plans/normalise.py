"""Stage 1: nested documents and sheets to measurement and patient tables, with a cleaning audit.

Each patient document carries everything one patient needs (identity, newborn
exam, hospital stay, gestational age and visits).  The extractions are
therefore computed as per-row masks over one scan of the documents instead of
re-joining pieces of the same document on its id: the only shuffles of this
stage are the code-document join, the business-key checks and the sheet join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from neogrowth.functions.binding import computed_once
from neogrowth.functions.dates import age_in_days, epoch_millis, epoch_millis_text, millis_to_timestamp, parse_epoch_date
from neogrowth.functions.missing import first_missing, is_missing
from neogrowth.operators.audit import drop_nulls_audited
from neogrowth.operators.keys import drop_ambiguous_keys
from neogrowth.sources.schemas import SHEET_KEYS, SHEET_VARIABLES, VISIT

# Audit names of the extractions, and the columns each one requires, in blame order.
NEWBORN = ("ExamenRecienNacido", ["ERN_Talla", "ERN_PC"])
HOSPITAL = ("HospitalizacionDiagnostico", ["HD_TotalDiasHospital"])
VISITS = ("Antropometria", ["V_id", "AN_timestamp", "AN_Talla", "AN_Peso", "AN_PC"])
GESTATION = ("EIP_EG", ["EIP_EG_DiasTotales", "EIP_EG_Selecciono"])
IDENTITY = ("Identificacion", ["Iden_FechaParto", "Iden_PesoParto", "Iden_Sexo", "Iden_Sede"])
CODES = ("Identificacion_codigo", ["Iden_Codigo", "Iden_Sede"])

# Audit names of the two business-key passes.
PATIENTS_KEY_PASS = "datos_pacientes"
ENRICHED_KEY_PASS = "tabla_pacientes_alim_ox"

BUSINESS_KEY = ["Iden_Sede", "Iden_Codigo"]

MEASUREMENT_COLUMNS = ["Paciente_ID", "AC_Num", "AC_Talla", "AC_Peso", "AC_PC", "AC_EG_Dias"]
PATIENT_COLUMNS = ["Paciente_ID", "Iden_Sexo", "HD_TotalDiasHospital", "Iden_Codigo", "Iden_Sede"]
ENRICHED_COLUMNS = (["Iden_Sexo", "HD_TotalDiasHospital", "Iden_Sede", "Iden_Codigo"]
                    + SHEET_VARIABLES + ["Paciente_ID"])


def _double(c: Column) -> Column:
    """Missing test of a floating-point field: null or NaN."""
    return is_missing(c, DoubleType())


def document_fields(docs: DataFrame) -> DataFrame:
    """Flat per-document fields, with the first missing field of each extraction (null when complete).

    Columns: ``Paciente_ID``, identity fields (birth time as epoch ms ``birth_ms``), newborn exam,
    hospital days, gestational age (raw double) and method, the visit list,
    and ``identity_missing``, ``newborn_missing``, ``hospital_missing``,
    ``gestation_missing``.
    """
    ident = F.col("Identificacion")
    exam = F.col("ExamenRecienNacido")
    ga = F.col("Pediatria").getField("ExamenInicialPediatria").getField("EIP_EdadGestacionalAlNacer")
    flat = docs.select(
        "Paciente_ID",
        epoch_millis(epoch_millis_text(ident.getField("Iden_FechaParto"))).alias("birth_ms"),
        ident.getField("Iden_PesoParto").alias("Iden_PesoParto"),
        ident.getField("Iden_Sexo").alias("Iden_Sexo"),
        ident.getField("Iden_Sede").alias("Iden_Sede"),
        exam.getField("ERN_Talla").alias("ERN_Talla"),
        exam.getField("ERN_PC").alias("ERN_PC"),
        F.col("HospitalizacionDiagnostico").getField("HD_TotalDiasHospital").alias("HD_TotalDiasHospital"),
        ga.getField("EIP_EG_DiasTotales").alias("EIP_EG_DiasTotales"),
        ga.getField("EIP_EG_Selecciono").alias("EIP_EG_Selecciono"),
        "Antropometria",
    )
    doubles = {"Iden_PesoParto", "ERN_Talla", "ERN_PC", "EIP_EG_DiasTotales"}
    _stored = {"Iden_FechaParto": "birth_ms"}

    def blame(required: list[str]) -> Column:
        return first_missing([(c, _double(F.col(c)) if c in doubles else F.col(_stored.get(c, c)).isNull())
                              for c in required])

    return flat.withColumns({
        "identity_missing": blame(IDENTITY[1]),
        "newborn_missing": blame(NEWBORN[1]),
        "hospital_missing": blame(HOSPITAL[1]),
        "gestation_missing": blame(GESTATION[1]),
    })


def _whole_days(ga: Column) -> Column:
    return ga.try_cast("long")


# ---------------------------------------------------------------- extractions

def extract_newborn_exam(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newborn length and head circumference per document; documents missing either are dropped and audited."""
    fields = docs.select("Paciente_ID",
                         F.col("ExamenRecienNacido").getField("ERN_Talla").alias("ERN_Talla"),
                         F.col("ExamenRecienNacido").getField("ERN_PC").alias("ERN_PC"))
    return drop_nulls_audited(fields, NEWBORN[1], NEWBORN[0])


def extract_hospital_stay(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Days in hospital per document; documents without it are dropped and audited."""
    fields = docs.select("Paciente_ID",
                         F.col("HospitalizacionDiagnostico").getField("HD_TotalDiasHospital")
                         .alias("HD_TotalDiasHospital"))
    return drop_nulls_audited(fields, HOSPITAL[1], HOSPITAL[0])


def extract_gestational_age(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gestational age at birth in whole days (truncated) and dating method; incomplete records dropped and audited."""
    ga = F.col("Pediatria").getField("ExamenInicialPediatria").getField("EIP_EdadGestacionalAlNacer")
    fields = docs.select("Paciente_ID",
                         ga.getField("EIP_EG_DiasTotales").alias("EIP_EG_DiasTotales"),
                         ga.getField("EIP_EG_Selecciono").alias("EIP_EG_Selecciono"))
    kept, dropped = drop_nulls_audited(fields, GESTATION[1], GESTATION[0])
    return kept.withColumn("EIP_EG_DiasTotales", _whole_days(F.col("EIP_EG_DiasTotales"))), dropped


def extract_identity(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Birth time, birth weight, sex and site per document; documents missing any are dropped and audited."""
    ident = F.col("Identificacion")
    fields = docs.select(
        "Paciente_ID",
        parse_epoch_date(epoch_millis_text(ident.getField("Iden_FechaParto"))).alias("Iden_FechaParto"),
        ident.getField("Iden_PesoParto").alias("Iden_PesoParto"),
        ident.getField("Iden_Sexo").alias("Iden_Sexo"),
        ident.getField("Iden_Sede").alias("Iden_Sede"),
    )
    return drop_nulls_audited(fields, IDENTITY[1], IDENTITY[0])


def extract_identity_codes(code_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Site-local patient code and site of record per code document; incomplete ones dropped and audited."""
    fields = code_docs.select("Paciente_ID",
                              F.col("Identificacion").getField("Iden_Codigo").alias("Iden_Codigo"),
                              F.col("Identificacion").getField("Iden_Sede").alias("Iden_Sede"))
    return drop_nulls_audited(fields, CODES[1], CODES[0])


def visit_elements(docs: DataFrame) -> DataFrame:
    """One row per visit element (``pos`` 0-based); a null or empty list gives one row with null ``pos`` and fields."""
    return docs.select("Paciente_ID", F.posexplode_outer("Antropometria").alias("pos", "visit"))


def extract_visits(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete visits with parsed time; each incomplete visit, and each document without visits, is audited."""
    v = F.col("visit")
    fields = visit_elements(docs).select(
        "Paciente_ID",
        v.getField("V_id").alias("V_id"),
        parse_epoch_date(epoch_millis_text(v.getField("AN_timestamp"))).alias("AN_timestamp"),
        v.getField("AN_Talla").alias("AN_Talla"),
        v.getField("AN_Peso").alias("AN_Peso"),
        v.getField("AN_PC").alias("AN_PC"),
    )
    return drop_nulls_audited(fields, VISITS[1], VISITS[0])


# ---------------------------------------------------------------- measurements

def _visit_complete(v: Column, millis: Column) -> Column:
    return (v.getField("V_id").isNotNull() & millis.isNotNull()
            & ~_double(v.getField("AN_Talla")) & ~_double(v.getField("AN_Peso")) & ~_double(v.getField("AN_PC")))


def _visit_millis(v: Column) -> Column:
    return epoch_millis(epoch_millis_text(v.getField("AN_timestamp")))


def _visit_context(docs: DataFrame) -> DataFrame:
    """Complete visits with epoch-ms time, and the birth time and gestational age of their document."""
    fields = document_fields(docs)
    visits = fields.select(
        "Paciente_ID",
        F.when(F.col("identity_missing").isNull(), F.col("birth_ms")).alias("birth_ms"),
        F.when(F.col("gestation_missing").isNull(), _whole_days(F.col("EIP_EG_DiasTotales")))
        .alias("EIP_EG_DiasTotales"),
        F.explode("Antropometria").alias("visit"),
    ).withColumn("visit_ms", _visit_millis(F.col("visit")))
    v = F.col("visit")
    return visits.filter(_visit_complete(v, F.col("visit_ms"))).select(
        "Paciente_ID",
        v.getField("V_id").alias("V_id"),
        "visit_ms",
        v.getField("AN_Talla").alias("AN_Talla"),
        v.getField("AN_Peso").alias("AN_Peso"),
        v.getField("AN_PC").alias("AN_PC"),
        "birth_ms",
        "EIP_EG_DiasTotales",
    )


def join_visit_context(docs: DataFrame) -> DataFrame:
    """Complete visits with the birth time and whole-day gestational age of their document.

    Each is null when that document failed its identity or gestational-age
    check.  Both come from the visit's own document, so no join is needed.
    """
    ctx = _visit_context(docs)
    return ctx.select(
        "Paciente_ID", "V_id", millis_to_timestamp(F.col("visit_ms")).alias("AN_timestamp"),
        "AN_Talla", "AN_Peso", "AN_PC",
        millis_to_timestamp(F.col("birth_ms")).alias("Iden_FechaParto"), "EIP_EG_DiasTotales",
    )


def _visit_age() -> Column:
    return age_in_days(F.col("visit_ms"), F.col("birth_ms"), F.col("EIP_EG_DiasTotales"))


def visit_ages(docs: DataFrame) -> DataFrame:
    """Corrected age of each complete visit: whole days since birth, floored, plus gestational age."""
    ctx = _visit_context(docs)
    return ctx.select("Paciente_ID", "V_id", millis_to_timestamp(F.col("visit_ms")).alias("AN_timestamp"),
                      _visit_age().alias("AC_EG_Dias"))


def visit_measurements(docs: DataFrame) -> DataFrame:
    """Measurement rows of the complete visits, renamed to the curated names, with corrected age."""
    ctx = _visit_context(docs)
    return ctx.select(
        "Paciente_ID",
        F.col("V_id").alias("AC_Num"),
        F.col("AN_Talla").alias("AC_Talla"),
        F.col("AN_Peso").alias("AC_Peso"),
        F.col("AN_PC").alias("AC_PC"),
        _visit_age().alias("AC_EG_Dias"),
    )


def birth_measurements(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One visit-0 row per document with a complete identity record, followed by the document's fields ``carry``.

    Weight is the birth weight; length and head size come from the newborn exam
    and age from the gestational age, each null when that extraction dropped
    the document.  No range check.
    """
    f = document_fields(docs).filter(F.col("identity_missing").isNull())
    newborn_ok = F.col("newborn_missing").isNull()
    return f.select(
        "Paciente_ID",
        F.lit(0).cast("long").alias("AC_Num"),
        F.when(newborn_ok, F.col("ERN_Talla")).alias("AC_Talla"),
        F.col("Iden_PesoParto").alias("AC_Peso"),
        F.when(newborn_ok, F.col("ERN_PC")).alias("AC_PC"),
        F.when(F.col("gestation_missing").isNull(), _whole_days(F.col("EIP_EG_DiasTotales"))).alias("AC_EG_Dias"),
        *carry,
    )


def union_measurements(docs: DataFrame) -> DataFrame:
    """Bag union of visit rows (``source`` 'visit') and birth rows ('birth'), aligned by column name."""
    return (visit_measurements(docs).withColumn("source", F.lit("visit"))
            .unionByName(birth_measurements(docs).withColumn("source", F.lit("birth"))))


def build_measurements(docs: DataFrame, carry: Sequence[str] = (), visits: Sequence[int] | None = None) -> DataFrame:
    """Measurement table: every complete visit with corrected age, plus one birth row per identified patient.

    The document's fields ``carry``, as ``document_fields`` names them, follow.  With ``visits`` only the rows of
    these visit numbers are built; the others go before their dates and values are looked at.

    Computed in one pass over the documents: the birth slot is put in front of
    the visit list and the combined list is exploded once, so the documents
    are scanned once and no union or join is planned.  Repeated visits and
    repeated visit numbers stay; nothing is range-checked.
    """
    f = document_fields(docs)
    slots = F.concat(F.array(F.lit(None).cast(VISIT)),
                     F.coalesce(F.col("Antropometria"), F.array().cast(ArrayType(VISIT))))
    ga = F.when(F.col("gestation_missing").isNull(), _whole_days(F.col("EIP_EG_DiasTotales")))
    identified = F.col("identity_missing").isNull()
    exploded = f.select(
        "Paciente_ID", "Iden_PesoParto", "ERN_Talla", "ERN_PC",
        F.when(identified, F.col("birth_ms")).alias("_birth_ms"),
        identified.alias("_identified"),
        F.col("newborn_missing").isNull().alias("_newborn_ok"),
        ga.alias("_ga"),
        *carry,
        F.posexplode(slots).alias("_slot", "visit"),
    )
    v = F.col("visit")
    is_birth = F.col("_slot") == 0
    number = F.when(is_birth, F.lit(0).cast("long")).otherwise(v.getField("V_id"))
    if visits is not None:
        exploded = exploded.filter(number.isin(*visits))
    rows = exploded.withColumn("_ms", _visit_millis(v)).filter(
        F.when(is_birth, F.col("_identified")).otherwise(_visit_complete(v, F.col("_ms"))))
    return computed_once(rows.select(
        "Paciente_ID",
        number.alias("AC_Num"),
        F.when(is_birth, F.when(F.col("_newborn_ok"), F.col("ERN_Talla"))).otherwise(v.getField("AN_Talla"))
        .alias("AC_Talla"),
        F.when(is_birth, F.col("Iden_PesoParto")).otherwise(v.getField("AN_Peso")).alias("AC_Peso"),
        F.when(is_birth, F.when(F.col("_newborn_ok"), F.col("ERN_PC"))).otherwise(v.getField("AN_PC"))
        .alias("AC_PC"),
        F.when(is_birth, F.col("_ga")).otherwise(age_in_days(F.col("_ms"), F.col("_birth_ms"), F.col("_ga")))
        .alias("AC_EG_Dias"),
        *carry,
    ))


def visit_spans(docs: DataFrame, before: datetime) -> DataFrame:
    """``Paciente_ID, first_ms, last_ms, last_age``: first and last visit of each document, and the corrected age at the last.

    Only complete visits of known age count that lie between birth and the time ``before``.
    """
    visits = _visit_context(docs).withColumn("age", _visit_age()).filter(
        F.col("age").isNotNull() & (F.col("visit_ms") >= F.col("birth_ms")) & (F.col("visit_ms") < int(before.timestamp() * 1000)))
    return visits.groupBy("Paciente_ID").agg(
        F.min("visit_ms").alias("first_ms"), F.max("visit_ms").alias("last_ms"), F.max("age").alias("last_age"))


# ---------------------------------------------------------------- patients

@dataclass(frozen=True)
class PatientTables:
    """Patient table after the first business-key pass, and the rows that pass dropped."""

    patients: DataFrame
    dropped: DataFrame


def patient_rows(docs: DataFrame, code_docs: DataFrame) -> DataFrame:
    """Sex and hospital days per identified patient, with code and site of record, before the key check.

    Hospital days are null when that extraction dropped the document; code
    and site are null without a complete code document.  Both tables have
    unique ids, so the join never multiplies rows.
    """
    f = document_fields(docs).filter(F.col("identity_missing").isNull())
    identity = f.select(
        "Paciente_ID", "Iden_Sexo",
        F.when(F.col("hospital_missing").isNull(), F.col("HD_TotalDiasHospital")).alias("HD_TotalDiasHospital"),
    )
    codes, _ = extract_identity_codes(code_docs)
    return identity.join(codes, "Paciente_ID", "left").select(*PATIENT_COLUMNS)


def build_patients(docs: DataFrame, code_docs: DataFrame) -> PatientTables:
    """Patient rows with every row of a repeated ``(Iden_Sede, Iden_Codigo)`` dropped (nulls equal).

    The same code at two sites keeps both, the same site and code drops both,
    and two or more patients without a code all go.
    """
    kept, dropped = drop_ambiguous_keys(patient_rows(docs, code_docs), BUSINESS_KEY)
    return PatientTables(kept, dropped)


@dataclass(frozen=True)
class EnrichedTables:
    """Enriched patient table after the second business-key pass, and one row per joined row it dropped."""

    patients: DataFrame
    dropped: DataFrame


def join_sheet(patients: DataFrame, sheet: DataFrame, variables: Sequence[str] = SHEET_VARIABLES) -> DataFrame:
    """Patients left-joined to the sheet row of their key, with ``sheet_rows``: how many sheet rows carry the key.

    Of the sheet's columns only ``variables`` are read and joined.

    The sheet is reduced to one row per key, with its row count, before the
    join, so the join never multiplies rows and a repeated key cannot skew it.
    A null key matches nothing (``sheet_rows`` 0, variables null).  With several
    sheet rows, each variable is that of any of them.
    """
    per_key = (computed_once(sheet.select(*SHEET_KEYS, *variables)).filter(F.col("Iden_Codigo").isNotNull() & F.col("Iden_Sede").isNotNull())
               .groupBy(*SHEET_KEYS)
               .agg(F.count(F.lit(1)).alias("_sheet_rows"),
                    *[F.any_value(c).alias(c) for c in variables]))
    joined = patients.join(per_key, SHEET_KEYS, "left")
    columns = [c for c in ENRICHED_COLUMNS if c in variables or c not in SHEET_VARIABLES]
    return joined.select(*columns, F.coalesce(F.col("_sheet_rows"), F.lit(0)).alias("sheet_rows"))


def split_sheet_join(joined: DataFrame) -> EnrichedTables:
    """Second key pass over ``join_sheet`` rows: a patient whose key is on several sheet rows would appear
    that many times, so it is dropped and audited once per such joined row."""
    kept = joined.filter(F.col("sheet_rows") <= 1).drop("sheet_rows")
    dropped = joined.filter(F.col("sheet_rows") > 1).select(
        "Paciente_ID", "Iden_Sede", "Iden_Codigo",
        F.explode(F.sequence(F.lit(1), F.col("sheet_rows"))).alias("_copy"),
    ).drop("_copy")
    return EnrichedTables(kept, dropped)


def enrich_patients(patients: DataFrame, sheet: DataFrame, variables: Sequence[str] = SHEET_VARIABLES) -> EnrichedTables:
    """Join the nine weaning and feeding variables, or only ``variables``, onto patients by site and code.

    ``patients`` must have unique business keys, as ``build_patients`` leaves
    them; ``sheet`` is the typed sheet.  A key on several sheet rows would give
    its patient that many joined rows, so the patient is dropped (whether the
    rows agree or not) and audited once per joined row.  A null key matches
    nothing and keeps null variables.
    """
    return split_sheet_join(join_sheet(patients, sheet, variables))


def dropped_for_keys(patient_tables: PatientTables, enriched: EnrichedTables) -> DataFrame:
    """Rows removed by both business-key passes: ``source_table, Paciente_ID, Iden_Sede, Iden_Codigo``."""
    first = patient_tables.dropped.select(F.lit(PATIENTS_KEY_PASS).alias("source_table"),
                                          "Paciente_ID", "Iden_Sede", "Iden_Codigo")
    second = enriched.dropped.select(F.lit(ENRICHED_KEY_PASS).alias("source_table"),
                                     "Paciente_ID", "Iden_Sede", "Iden_Codigo")
    return first.unionByName(second)


# ---------------------------------------------------------------- audit

def _audit_entry(table: str, column: Column) -> Column:
    return F.struct(F.lit(table).alias("source_table"), column.alias("column_name"))


def document_null_audit(docs: DataFrame, with_hospital: bool = True) -> DataFrame:
    """Null-audit rows of the per-document extractions and of the visits, in one pass over the documents.

    Each failing extraction, each incomplete visit and, blamed on ``V_id``, a visit list that is null or empty
    gives a row: ``source_table, column_name, Paciente_ID``.  A slot for the document itself is put in front of its
    visits, and complete visits go before any failure is listed.
    """
    per_doc = [(NEWBORN[0], "newborn_missing")]
    if with_hospital:
        per_doc.append((HOSPITAL[0], "hospital_missing"))
    per_doc += [(GESTATION[0], "gestation_missing"), (IDENTITY[0], "identity_missing")]
    visits, v = F.col("Antropometria"), F.col("visit")
    slots = document_fields(docs).select(
        "Paciente_ID", *[c for _, c in per_doc], (F.coalesce(F.size(visits), F.lit(0)) <= 0).alias("_no_visits"),
        F.posexplode(F.concat(F.array(F.lit(None).cast(VISIT)), F.coalesce(visits, F.array().cast(ArrayType(VISIT))))).alias("_slot", "visit"))
    is_document = F.col("_slot") == 0
    reason = first_missing([
        ("V_id", v.getField("V_id").isNull()),
        ("AN_timestamp", _visit_millis(v).isNull()),
        ("AN_Talla", _double(v.getField("AN_Talla"))),
        ("AN_Peso", _double(v.getField("AN_Peso"))),
        ("AN_PC", _double(v.getField("AN_PC"))),
    ])
    no_visits = F.when(F.col("_no_visits"), F.lit(VISITS[1][0]))
    entries = F.array(*[_audit_entry(t, F.when(is_document, F.col(c))) for t, c in per_doc],
                      _audit_entry(VISITS[0], F.when(is_document, no_visits).otherwise(reason)))
    failures = slots.filter(is_document | ~_visit_complete(v, _visit_millis(v))).select("Paciente_ID", F.inline(entries))
    return failures.filter(F.col("column_name").isNotNull()).select("source_table", "column_name", "Paciente_ID")


def dropped_for_nulls(docs: DataFrame, code_docs: DataFrame) -> DataFrame:
    """Rows dropped by the six extractions: ``source_table, column_name, Paciente_ID``, one per dropped row."""
    _, code_rows = extract_identity_codes(code_docs)
    return document_null_audit(docs).unionByName(code_rows)


def audit_rows(nulls: DataFrame, key_drops: DataFrame) -> DataFrame:
    """Rows dropped for nulls and for their business key in one form: ``source_table, reason, column_name, Paciente_ID``."""
    dups = key_drops.select("source_table", F.lit("duplicate").alias("reason"),
                            F.lit(None).cast("string").alias("column_name"), "Paciente_ID")
    return nulls.select("source_table", F.lit("null").alias("reason"), "column_name", "Paciente_ID").unionByName(dups)


def cleaning_audit(docs: DataFrame, code_docs: DataFrame, key_drops: DataFrame) -> DataFrame:
    """Every row dropped in stage 1: ``source_table, reason ('null' or 'duplicate'), column_name, Paciente_ID``."""
    return audit_rows(dropped_for_nulls(docs, code_docs), key_drops)
