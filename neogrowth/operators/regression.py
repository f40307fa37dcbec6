"""Linear regression with an intercept per group, from sums that Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = "term string, n long, coefficient double, std_error double"

# Below this share of a term's own variation, what the other terms leave of it counts as rounding error.
DEPENDENT = 1e-10


def _solve(products: np.ndarray, n: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors from the centred cross products of the terms and, last, the response."""
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    free = values < DEPENDENT  # directions in which the coefficients can move without changing the fit
    undetermined = (vectors[:, free] ** 2).sum(axis=1) > DEPENDENT
    inverse = (vectors[:, ~free] / values[~free]) @ vectors[:, ~free].T / np.outer(scale, scale)
    coefficients = inverse @ products[:-1, -1]
    spare = n - groups - int((~free).sum())
    residual = max(products[-1, -1] - coefficients @ products[:-1, -1], 0.0)
    errors = np.sqrt(np.diag(inverse) * residual / spare) if spare > 0 else np.full(len(scale), np.nan)
    return np.where(undetermined, np.nan, coefficients), np.where(undetermined, np.nan, errors)


def grouped_regression(rows: DataFrame, response: str, terms: Sequence[str], group: str) -> DataFrame:
    """Least squares of ``response`` on ``terms``, each value of ``group`` with an intercept of its own.

    Returns one row per term: ``term, n, coefficient, std_error``.  Rows with a null or NaN in any of the columns are
    left out; ``n`` counts the others.  A coefficient that the data don't determine is null, as are standard errors
    when no degree of freedom is left.  Each group is reduced to its centred cross products where its rows lie, so
    neither a large group nor many groups gather in one task.
    """
    columns = [*terms, response]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    used = rows.select(F.col(group).alias("_group"), *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)]).dropna()
    by_group = used.groupBy("_group").agg(F.count("*").alias("n"), *[F.covar_pop(f"_{i}", f"_{j}").alias(f"_{i}_{j}") for i, j in pairs])
    total = by_group.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("groups"),
                         F.array(*[F.coalesce(F.sum(F.col("n") * F.col(f"_{i}_{j}")), F.lit(0.0)) for i, j in pairs]).alias("products"))

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for total_row in batch.itertuples():
                products = np.zeros((len(columns), len(columns)))
                for (i, j), value in zip(pairs, total_row.products):
                    products[i, j] = products[j, i] = value
                coefficients, errors = _solve(products, total_row.n, total_row.groups)
                yield pd.DataFrame({"term": list(terms), "n": total_row.n, "coefficient": coefficients, "std_error": errors})

    found = total.mapInPandas(effects, EFFECTS)
    return found.select("term", "n", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("coefficient", "std_error")])
