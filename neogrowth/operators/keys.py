"""Business-key checks and per-entity existence flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of ways each repeated key is split when its rows are matched back, so
# that a key holding a large share of the rows (for example, all patients
# without a code) is spread over that many tasks instead of one.
DEFAULT_SALT_BUCKETS = 32


def mark_ambiguous_keys(df: DataFrame, keys: Sequence[str], flag: str = "ambiguous",
                        salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """``df`` with a boolean column ``flag``: true when the row's key occurs on two or more rows.

    Null key parts equal each other, as in grouping.  Key counts are
    aggregated with map-side partial aggregation, so a hot key costs one row
    per task in the count.  Only repeated keys are matched back, on the key
    plus a salt taken from a hash of the whole row: each repeated key is copied
    ``salt_buckets`` times on the small side, and the rows of a hot key spread
    over that many tasks on the large side.  The salt is a pure function of the
    row, so recomputing a lost task gives the same split.
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                .filter(F.col("_rows") > 1)
                .select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_rk_salt"),
                        F.lit(True).alias("_repeated")))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    condition = [salted[k].eqNullSafe(repeated[f"_rk_{k}"]) for k in keys]
    condition.append(salted["_salt"] == repeated["_rk_salt"])
    marked = salted.join(repeated, condition, "left")
    return marked.select(*[F.col(c) for c in df.columns], F.col("_repeated").isNotNull().alias(flag))


def drop_ambiguous_keys(df: DataFrame, keys: Sequence[str],
                        salt_buckets: int = DEFAULT_SALT_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key occurs once and rows whose key repeats (see ``mark_ambiguous_keys``).

    Every row of a repeated key is dropped (no copy is kept).  Returns
    ``(kept, dropped)`` with the columns of ``df``.
    """
    marked = mark_ambiguous_keys(df, keys, "_ambiguous", salt_buckets)
    kept = marked.filter(~F.col("_ambiguous")).drop("_ambiguous")
    dropped = marked.filter(F.col("_ambiguous")).drop("_ambiguous")
    return kept, dropped


def flag_by_existence(entities: DataFrame, facts: DataFrame, id_col: str,
                      flags: dict[str, Column], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``entities`` row: ``id_col``, the columns ``carry`` and, per flag, whether any fact row of that id satisfies its predicate.

    Facts are reduced per id with partial aggregation before the join, so a
    busy id costs one row per task.  Flags are never null: no fact row, or
    no satisfying one, gives false.
    """
    per_id = facts.groupBy(id_col).agg(*[
        F.bool_or(F.coalesce(predicate, F.lit(False))).alias(name) for name, predicate in flags.items()
    ])
    joined = entities.select(id_col, *carry).join(per_id, id_col, "left")
    return joined.select(id_col, *carry, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in flags])
