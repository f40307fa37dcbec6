"""How long infants stay in follow-up: the share still followed after each day, per site."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neogrowth.functions.dates import MILLIS_PER_DAY

KEY_DATE = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Silence after which an infant counts as lost, unless its follow-up was complete.
SILENCE = timedelta(days=90)

# Corrected age at which follow-up is complete: six months after term.
COMPLETE_AGE = 462


def follow_up_ends(spans: DataFrame, patients: DataFrame, key_date: datetime = KEY_DATE) -> DataFrame:
    """``Paciente_ID, Iden_Sede, day, lost``: the day, counted from the first visit, on which each patient was last seen.

    ``spans`` comes from ``visit_spans`` up to ``key_date``.  A patient is lost when the last visit lies more than
    ``SILENCE`` back and before ``COMPLETE_AGE``; all others may still come or have completed their follow-up.
    """
    silent_since = int((key_date - SILENCE).timestamp() * 1000)
    lost = (F.col("last_ms") < silent_since) & (F.col("last_age") < COMPLETE_AGE)
    day = F.floor((F.col("last_ms") - F.col("first_ms")) / MILLIS_PER_DAY)
    return patients.join(spans, "Paciente_ID").select("Paciente_ID", "Iden_Sede", day.alias("day"), lost.alias("lost"))


def retention(ends: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per site: ``Iden_Sede, day, at_risk, lost, share_followed`` for each day with losses.

    A missing site is a site of its own.  Patients are counted per site and day first, so the running totals of even
    the largest site pass over no more rows than it has days.
    """
    days = ends.groupBy("Iden_Sede", "day").agg(F.count("*").alias("seen"), F.count_if("lost").alias("lost"))
    site = Window.partitionBy("Iden_Sede").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("seen").over(site.rowsBetween(0, Window.unboundedFollowing)))
    followed = F.product(1 - F.col("lost") / F.col("at_risk")).over(site.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("share_followed", followed).filter("lost > 0").select("Iden_Sede", "day", "at_risk", "lost", "share_followed")
