"""Least squares as a Spark aggregation.

A linear fit needs only the column means and the central co-moments. Centring keeps these numerically
stable when values are large relative to their spread. They are combined map-side regardless of group
skew and can be merged across periods, so a single scan can fit one global model, one per category or
one per month. The normal equations are then solved by a column expression, so the work stays on the
executors for any number of groups.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Solves the augmented matrix `equations` by Gauss-Jordan elimination.
# A term gets weight 0 if it isn't `usable`, or if earlier terms explain all but 1e-11 of its variance.
_GAUSS_JORDAN_SQL = """
    aggregate(
        sequence(0, size(equations) - 1),
        equations,
        (matrix, k) -> transform(matrix, (line, i) -> zip_with(
            line,
            transform(matrix[k], x -> IF(usable[k] AND matrix[k][k] > 1e-11 * equations[k][k], x / matrix[k][k], 0D)),
            (own, unit) -> IF(i = k, unit, own - line[k] * unit))),
        matrix -> transform(matrix, line -> element_at(line, -1)))
"""


def moment_aggregates(features: Sequence[str], target: str) -> list[Column]:
    """Return the aggregates :func:`solve_normal_equations` needs to fit ``target`` on an intercept and ``features``."""
    terms = [f"double(`{name}`)" for name in (*features, target)]
    means = [f"avg({term}) AS mean_{i}" for i, term in enumerate(terms)]
    comoments = [
        f"covar_pop({terms[i]}, {terms[j]}) * count(*) AS product_{i}_{j}"
        for i, j in _term_index_pairs(features)
    ]
    return _with_ranges(features, "double(count(*)) AS mass", *means, *comoments)


def weighted_moment_aggregates(
    features: Sequence[str], target: str, weight: str, approx_means: Sequence[float]
) -> list[Column]:
    """Return the weighted equivalent of :func:`moment_aggregates`.

    Spark has no weighted covariance, so features are shifted by ``approx_means`` for numerical stability.
    """
    shifts = [f"{shift:.17e}" for shift in (*approx_means, 0.0)]
    terms = [
        f"(`{name}` - {shift})" for name, shift in zip((*features, target), shifts)
    ]
    total_weight = f"sum(`{weight}`)"
    sums = [f"sum(`{weight}` * {term})" for term in terms]
    means = [
        f"{shift} + {total} / {total_weight} AS mean_{i}"
        for i, (shift, total) in enumerate(zip(shifts, sums))
    ]
    comoments = [
        f"sum(`{weight}` * {terms[i]} * {terms[j]}) - {sums[i]} * {sums[j]} / {total_weight} AS product_{i}_{j}"
        for i, j in _term_index_pairs(features)
    ]
    return _with_ranges(features, f"{total_weight} AS mass", *means, *comoments)


def merge_moments(moments: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Merge rows of :func:`moment_aggregates` into one row per ``key``. Expects only a few rows per key."""
    term_indices = range(len(features) + 1)
    window = f"OVER (PARTITION BY {key})"
    pooled_means = [
        f"sum(mass * mean_{i}) {window} / sum(mass) {window} AS centre_{i}"
        for i in term_indices
    ]
    aggregates = [
        *(f"sum({name}) AS {name}" for name in ("row_count", "mass")),
        *(
            f"{bound}({bound}_{i}) AS {bound}_{i}"
            for i in term_indices[:-1]
            for bound in ("min", "max")
        ),
        *(f"min(centre_{i}) AS mean_{i}" for i in term_indices),
        *(
            f"sum(product_{i}_{j} + mass * (mean_{i} - centre_{i}) * (mean_{j} - centre_{j})) AS product_{i}_{j}"
            for i, j in _term_index_pairs(features)
        ),
    ]
    return (
        moments.selectExpr("*", *pooled_means)
        .groupBy(key)
        .agg(*map(F.expr, aggregates))
    )


def solve_normal_equations(
    moments: DataFrame, passthrough_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return one fit per row of moments: ``row_count``, ``kept`` features, ``means``, ``intercept`` and ``weights``.

    ``weights`` is in the order of ``features``. A constant feature is omitted from ``kept`` and gets weight 0.
    A feature collinear with earlier ones is kept with weight 0, which is one of the equally good solutions.
    ``explained`` is the reduction in the target's sum of squares. ``passthrough_columns`` are returned unchanged.
    """
    feature_indices = range(len(features))
    target_index = len(features)
    matrix_rows = [
        _array_sql(
            f"product_{min(i, j)}_{max(i, j)}" for j in (*feature_indices, target_index)
        )
        for i in feature_indices
    ]
    return (
        moments.selectExpr(
            *passthrough_columns,
            *("row_count", "mass", f"mean_{target_index} AS target_mean"),
            f"{_array_sql(f'mean_{i}' for i in feature_indices)} AS means",
            f"{_array_sql(matrix_rows)} AS equations",
            f"{_array_sql(f'min_{i} < max_{i}' for i in feature_indices)} AS usable",
        )
        .withColumn("weights", F.expr(_GAUSS_JORDAN_SQL))
        .selectExpr(
            *passthrough_columns,
            "row_count",
            f"filter({_array_sql(map(repr, features))}, (name, i) -> usable[i]) AS kept",
            "means",
            f"target_mean - {_dot_product_sql('weights', 'means')} AS intercept",
            "weights",
            f"mass * pow(target_mean, 2) + {_dot_product_sql('weights', f'transform(equations, line -> line[{target_index}])')}"
            " AS explained",
        )
    )


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction for a row that has been joined to its fit's ``intercept`` and ``weights``."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(f"weights[{i}] * `{name}`" for i, name in enumerate(features)),
            ]
        )
    )


def _term_index_pairs(features: Sequence[str]) -> list[tuple[int, int]]:
    """Return the upper-triangle index pairs, with the target last. The unused target-target pair is omitted."""
    return list(combinations_with_replacement(range(len(features) + 1), 2))[:-1]


def _with_ranges(features: Sequence[str], *aggregates: str) -> list[Column]:
    ranges = [
        f"{bound}(`{name}`) AS {bound}_{i}"
        for i, name in enumerate(features)
        for bound in ("min", "max")
    ]
    return [F.expr(sql) for sql in ("count(*) AS row_count", *aggregates, *ranges)]


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (a, b) -> a + b)"
