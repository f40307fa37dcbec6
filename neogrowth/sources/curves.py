"""Growth-curve catalogue.

Curves arrive as one file per standard, measure and sex: z-score lines for
Fenton and WHO and Fenton percentiles.  Only the file path says which curve a
row belongs to.  The catalogue puts them in one small table keyed by
``(standard, sex, measure, days)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.sources.schemas import CURVE_LINES, PERCENTILES

# Sex codes of the patient documents, by the word used in curve file names.
SEX_CODES = {"ninos": 1, "ninas": 2}

# Measure names used in curve file names, by measurement column.
MEASURES = {"AC_Peso": "peso", "AC_Talla": "talla", "AC_PC": "pc"}

STANDARDS = ["fenton", "who"]

_FILE_PATTERN = r"(?:^|/)(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$"

CATALOGUE_KEY = ["standard", "sex", "measure", "days"]


def tag_curve_rows(rows: DataFrame) -> DataFrame:
    """Add ``standard``, ``sex`` and ``measure``, read from ``source_file`` alone; rows whose path names no curve are left out."""
    path = F.col("source_file")
    sex_word = F.regexp_extract(path, _FILE_PATTERN, 3)
    tagged = rows.withColumns({
        "standard": F.regexp_extract(path, _FILE_PATTERN, 4),
        "measure": F.regexp_extract(path, _FILE_PATTERN, 2),
        "sex": F.when(sex_word == "ninos", F.lit(SEX_CODES["ninos"]))
                .when(sex_word == "ninas", F.lit(SEX_CODES["ninas"])).cast("long"),
    })
    return tagged.filter(F.col("sex").isNotNull() & F.col("days").isNotNull())


def curve_catalogue(zscores: DataFrame, percentiles: DataFrame) -> DataFrame:
    """One row per ``(standard, sex, measure, days)`` found in either table.

    Columns: ``standard, sex, measure, days``, the seven lines ``des_3Neg`` to
    ``des_3`` (null where the file has no such line or no row for the day) and
    ``p10``, the Fenton 10th percentile (null for WHO).  Values are kept in the
    curves' units: kg for weight, cm otherwise.  Columns bind by name.
    """
    lines = (tag_curve_rows(zscores)
             .select(*CATALOGUE_KEY, *CURVE_LINES)
             .dropDuplicates(CATALOGUE_KEY))
    p10 = (tag_curve_rows(percentiles)
           .filter(F.col("standard") == "fenton")
           .select(*CATALOGUE_KEY, "p10")
           .dropDuplicates(CATALOGUE_KEY))
    return lines.join(p10, CATALOGUE_KEY, "full").select(*CATALOGUE_KEY, *CURVE_LINES, "p10")


def curves_by_day(catalogue: DataFrame) -> DataFrame:
    """Catalogue reshaped to one row per ``(standard, sex, days)`` with one struct per measure.

    Lets a series look up all three measures with a single join.
    """
    measure_struct = F.struct(*CURVE_LINES, "p10")
    return (catalogue.groupBy("standard", "sex", "days")
            .agg(*[F.first(F.when(F.col("measure") == m, measure_struct), ignorenulls=True).alias(m)
                   for m in MEASURES.values()]))


def _read_one_csv(spark: SparkSession, folder: str, relative: str, columns: dict[str, str]) -> DataFrame:
    raw = spark.read.option("header", True).csv(f"{folder.rstrip('/')}/{relative}")
    present = set(raw.columns)
    return raw.select(
        F.lit(relative).alias("source_file"),
        F.col("days").try_cast("double").try_cast("long").alias("days"),
        *[(F.col(f"`{src}`").try_cast("double") if src in present else F.lit(None).cast("double")).alias(dst)
          for dst, src in columns.items()],
    )


def read_curve_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the 18 curve CSV files under ``folder`` into the z-score and percentile table shapes.

    Expected layout: ``curvas_desviaciones_{fenton|who}/z_scores_{m}_{s}_{std}.csv`` and
    ``curvas_percentiles_fenton/percentiles_{m}_{s}_fenton.csv`` with ``m`` in
    pc, talla, peso and ``s`` in ninos, ninas.  Each file is read on its own so
    columns bind by header name, never by position; a leading index column and
    any extra columns are ignored.
    """
    zscores, percentiles = [], []
    for measure in MEASURES.values():
        for sex in SEX_CODES:
            for standard in STANDARDS:
                rel = f"curvas_desviaciones_{standard}/z_scores_{measure}_{sex}_{standard}.csv"
                zscores.append(_read_one_csv(spark, folder, rel, {c: c for c in CURVE_LINES}))
            rel = f"curvas_percentiles_fenton/percentiles_{measure}_{sex}_fenton.csv"
            percentiles.append(_read_one_csv(spark, folder, rel, {p: p[1:] for p in PERCENTILES}))

    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    return union(zscores), union(percentiles)
