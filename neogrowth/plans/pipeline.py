"""The two stages assembled over one input folder as lazy DataFrames.

``Pipeline`` builds each intermediate once per instance and hands out the
DataFrames that the stage jobs write and the reports read.  Only the enriched
patients are computed at once; all else waits for an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.operators.timeseries import gap_fill
from neogrowth.plans import annotate, normalise, validate
from neogrowth.session import shared_folder
from neogrowth.sources.curves import curve_catalogue
from neogrowth.sources.inputs import Inputs, load_inputs
from neogrowth.sources.workbooks import typed_sheet


class Pipeline:
    """Stage 1 and stage 2 over the raw tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, inputs: Inputs | None = None):
        self.spark = spark
        self.folder = folder
        self._inputs = inputs

    # ---------------------------------------------------------- inputs
    @cached_property
    def inputs(self) -> Inputs:
        return self._inputs or load_inputs(self.spark, self.folder)

    @property
    def docs(self) -> DataFrame:
        return self.inputs.patient_docs

    @property
    def code_docs(self) -> DataFrame:
        return self.inputs.code_docs

    @cached_property
    def sheet(self) -> DataFrame:
        return typed_sheet(self.inputs.feeding_sheet)

    @cached_property
    def catalogue(self) -> DataFrame:
        return curve_catalogue(self.inputs.curve_zscores, self.inputs.curve_percentiles)

    # ---------------------------------------------------------- stage 1
    @cached_property
    def measurements(self) -> DataFrame:
        return normalise.build_measurements(self.docs)

    @cached_property
    def patient_tables(self) -> normalise.PatientTables:
        return normalise.build_patients(self.docs, self.code_docs)

    @cached_property
    def enriched_tables(self) -> normalise.EnrichedTables:
        return normalise.enrich_patients(self.patient_tables.patients, self.sheet)

    @property
    def patients(self) -> DataFrame:
        return self.patient_tables.patients

    @cached_property
    def patients_enriched(self) -> DataFrame:
        """The enriched patients, computed once and kept in the shared folder: most of stage 2 joins them several times."""
        shared_folder(self.spark)
        return self.enriched_tables.patients.checkpoint()

    @cached_property
    def key_drops(self) -> DataFrame:
        return normalise.dropped_for_keys(self.patient_tables, self.enriched_tables)

    @cached_property
    def cleaning_audit(self) -> DataFrame:
        return normalise.cleaning_audit(self.docs, self.code_docs, self.key_drops)

    # ---------------------------------------------------------- stage 2
    @cached_property
    def valid(self) -> DataFrame:
        return validate.filter_valid_measurements(self.measurements)

    @cached_property
    def valid_key_visits(self) -> DataFrame:
        """The rows of ``valid`` at birth and admission, without the cost of building those of later visits."""
        return validate.filter_valid_measurements(normalise.build_measurements(self.docs, visits=validate.KEY_VISITS))

    @cached_property
    def eligible(self) -> DataFrame:
        return validate.filter_eligible_patients(self.patients_enriched, self.valid_key_visits)

    @cached_property
    def cohort(self) -> DataFrame:
        return validate.cohort_measurements(self.valid, self.eligible)

    @cached_property
    def validation_audit(self) -> DataFrame:
        return validate.validation_audit(self.measurements, self.patients_enriched, self.eligible)

    @cached_property
    def patient_flags(self) -> DataFrame:
        return annotate.patient_flags(self.valid_key_visits, self.eligible, self.catalogue)

    @cached_property
    def observed_weeks(self) -> DataFrame:
        """Weekly means of eligible patients with ``_sex`` and the number of ``measurements``, each patient in one task.

        The patients are joined once and without their sheet variables, so they are not kept in the shared folder first.
        """
        enriched = normalise.enrich_patients(self.patients, self.sheet, variables=()).patients
        eligible = validate.filter_eligible_patients(enriched, self.valid_key_visits)
        sexes = eligible.select("Paciente_ID", annotate.curve_sex(F.col("Iden_Sexo")).alias("_sex"))
        # A patient's visits lie in one document, so no patient can crowd a task.  As many tasks as the session asks for
        # share the weeks, which take far more room once they are filled.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        by_patient = self.valid.repartition(tasks, "Paciente_ID")
        return annotate.weekly_mean(by_patient, count="measurements").join(sexes, "Paciente_ID")

    def _grid(self, only: int | None = None) -> DataFrame:
        return gap_fill(self.observed_weeks, "Paciente_ID", "Semana", annotate.SERIES_VALUES, carry=["_sex", "measurements"], only=only)

    @cached_property
    def weekly_grid(self) -> DataFrame:
        """Gap-filled weeks of eligible patients with ``observed``, ``first_step``, ``_sex`` and ``measurements``.

        The latter is the number of measurements in the last observed week up to the row's own.
        """
        return self._grid()

    @cached_property
    def series_with_sex(self) -> DataFrame:
        return annotate.series_from_grid(self.weekly_grid, "_sex")

    @property
    def weekly_series(self) -> DataFrame:
        return self.series_with_sex.drop("_sex")

    @cached_property
    def banded(self) -> DataFrame:
        return annotate.banded_series(self.series_with_sex, self.catalogue)

    def banded_week(self, week: int) -> DataFrame:
        """The rows of ``banded`` for one week, without the cost of filling and banding the others."""
        return annotate.banded_series(annotate.series_from_grid(self._grid(week), "_sex"), self.catalogue)

    @cached_property
    def weekly_bands(self) -> DataFrame:
        return annotate.attach_bands(self.banded)

    @cached_property
    def bands_long(self) -> DataFrame:
        return annotate.annotate_bands_long(self.banded)
