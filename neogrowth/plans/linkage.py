"""Registrations of the same infant, as after a transfer between sites.

Two registrations match if the births lie at most an hour apart, the sex is equal and at least three of
four birth values are.  So they agree on one of the four triples of values.  Registrations with the same sex,
triple and hour of birth match all at once and are tied to the first of them; ties between neighbouring hours
need only the last birth of one and the first of the other.  No pairs are compared, however many
registrations share their values.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.functions.dates import epoch_millis, epoch_millis_text
from neogrowth.operators.components import connected_components
from neogrowth.session import shared_folder

HOUR = 3_600_000


def _birth_values() -> dict[str, Column]:
    ga = F.col("Pediatria").getField("ExamenInicialPediatria").getField("EIP_EdadGestacionalAlNacer")
    return {
        "weight": F.col("Identificacion").getField("Iden_PesoParto"),
        "length": F.col("ExamenRecienNacido").getField("ERN_Talla"),
        "head": F.col("ExamenRecienNacido").getField("ERN_PC"),
        "gestation": ga.getField("EIP_EG_DiasTotales"),
    }


def matching_registrations(births: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that tie all matching registrations together.

    ``births`` has ``Paciente_ID``, ``birth_ms``, ``sex`` and the four birth values; null and NaN equal nothing.
    """
    values = list(_birth_values())
    triples = [F.when(F.greatest(*[F.isnull(v) | F.isnan(v) for v in triple]) | F.isnull("sex"), None).otherwise(
        F.struct(F.lit(i).alias("triple"), "sex", *[F.col(v).alias(f"value{k}") for k, v in enumerate(triple)]))
        for i, triple in enumerate(combinations(values, 3))]
    keyed = births.filter("birth_ms IS NOT NULL").select(
        "Paciente_ID", "birth_ms", F.floor(F.col("birth_ms") / HOUR).alias("hour"), F.explode(F.array_compact(F.array(*triples))).alias("same"))
    hours = keyed.groupBy("same", "hour").agg(
        F.min("Paciente_ID").alias("first_id"), F.min("birth_ms").alias("first_ms"), F.max("birth_ms").alias("last_ms"), F.count("*").alias("n"))
    hours = hours.checkpoint()
    within = keyed.join(hours.filter("n > 1"), ["same", "hour"]).select(F.col("Paciente_ID").alias("a"), F.col("first_id").alias("b"))
    later = hours.select("same", (F.col("hour") - 1).alias("hour"), F.col("first_id").alias("a"), F.col("first_ms").alias("next_ms"))
    across = hours.join(later, ["same", "hour"]).filter(F.col("next_ms") - F.col("last_ms") <= HOUR).select("a", F.col("first_id").alias("b"))
    return within.union(across).distinct()


def link_registrations(docs: DataFrame) -> DataFrame:
    """``Paciente_ID, infant, registrations, visits``, one row per patient document.

    Matches carry over from one registration to the next.  ``infant`` is the smallest id among an infant's
    registrations, ``registrations`` their number and ``visits`` the length of all their visit lists.
    """
    shared_folder(docs.sparkSession)
    ident = F.col("Identificacion")
    births = docs.select(
        "Paciente_ID",
        epoch_millis(epoch_millis_text(ident.getField("Iden_FechaParto"))).alias("birth_ms"),
        ident.getField("Iden_Sexo").alias("sex"),
        *[value.alias(name) for name, value in _birth_values().items()],
        F.greatest(F.size("Antropometria"), F.lit(0)).cast("long").alias("n_visits"),
    ).checkpoint()
    roots = connected_components(matching_registrations(births)).select(F.col("node").alias("Paciente_ID"), "root")
    named = births.join(roots, "Paciente_ID", "left").select("Paciente_ID", F.coalesce("root", "Paciente_ID").alias("infant"), "n_visits")
    infants = named.groupBy("infant").agg(F.count("*").alias("registrations"), F.sum("n_visits").alias("visits"))
    return named.join(infants, "infant").select("Paciente_ID", "infant", "registrations", "visits")
