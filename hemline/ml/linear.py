"""Linear regression of order line amounts: ordinary, robust and per-category fits, and monthly backtesting."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.ml.evaluation import regression_metrics
from hemline.ml.features import LINEAR_FEATURES, check_selected_features
from hemline.ml.least_squares import (
    fitted_value,
    merge_moments,
    moment_aggregates,
    solve_normal_equations,
    weighted_moment_aggregates,
)
from hemline.operators.joins import LookupTable
from hemline.runtime import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per selected, unscaled feature."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        products = [
            f"{weight:.17e} * `{name}`" for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([f"{self.intercept:.17e}", *products]))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame of features."""
        return rows.withColumn("prediction", self.prediction())

    def terms(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.weights}


_ZERO_MODEL = LinearModel(0.0, {})


def _add_fit(
    model: LinearModel, fit: Row, features: Sequence[str], share: float = 1.0
) -> LinearModel:
    weights = dict(zip(features, fit.weights))
    updated_weights = {
        name: model.weights.get(name, 0.0) + share * weights[name] for name in fit.kept
    }
    return LinearModel(
        model.intercept + share * (fit.intercept or 0.0), updated_weights
    )


def fit_linear(
    rows: DataFrame, features: Sequence[str] = LINEAR_FEATURES
) -> LinearModel:
    """Fit ``amount`` on the non-constant features by exact, unregularised least squares in a single scan."""
    fit = solve_normal_equations(
        rows.agg(*moment_aggregates(features, "amount")), [], features
    ).first()
    check_selected_features(fit.kept, features)
    return _add_fit(_ZERO_MODEL, fit, features)


def fit_robust(
    rows: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    threshold: float = 100.0,
    tolerance: float = 1e-6,
    max_passes: int = 500,
) -> LinearModel:
    """Minimise the Huber loss, which is quadratic for errors up to ``threshold`` rupees and linear beyond.

    Each pass over the cached rows computes the loss and a weighted least-squares step. Outliers always
    contribute fully to the gradient, but their Hessian contribution is scaled by ``damping``, which decays
    while steps succeed. This shifts from stable iteratively reweighted least squares to Newton's method,
    which converges in a few passes. Fitting stops when a nearly undamped step predicts a relative loss
    reduction below ``tolerance``.
    """
    abs_error = F.abs("error")
    loss = F.sum(
        F.when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
            threshold * (abs_error - threshold / 2)
        )
    )

    with cached(rows.select(*features, "amount")) as raw_df:
        row_count, *means = raw_df.agg(F.count("*"), *map(F.avg, features)).first()
        if not row_count:
            log.warning("There are no rows to fit; the robust model predicts 0.")
            return _ZERO_MODEL
        # Centre the features so that rounding errors in large values don't mask the final loss improvements.
        feature_means = dict(zip(features, means))
        centred_df = raw_df.withColumns(
            {name: F.col(name) - mean for name, mean in feature_means.items()}
        )

        def compute_step(
            model: LinearModel, damping: float, approx_means: Sequence[float]
        ) -> Row:
            weight = F.when(abs_error <= threshold, 1.0).otherwise(
                damping * threshold / abs_error
            )
            working_residual = F.when(abs_error <= threshold, F.col("error")).otherwise(
                F.col("error") / damping
            )
            errors = centred_df.withColumn(
                "error", F.col("amount") - model.prediction()
            )
            aggregates = weighted_moment_aggregates(
                features, "pull", "weight", approx_means
            )
            moments = errors.withColumns(
                {"weight": weight, "pull": working_residual}
            ).agg(loss.alias("loss"), *aggregates)
            return solve_normal_equations(moments, ["loss"], features).first()

        model, damping, step_size = _ZERO_MODEL, 1.0, 1.0
        step = compute_step(model, damping, [0.0] * len(features))
        rounding_noise = step.loss * 1e-20
        for passes in range(1, max_passes):
            has_converged = damping < 0.01 and step.explained <= tolerance * step.loss
            if has_converged or step.loss <= rounding_noise or step_size < 1e-9:
                log.info(
                    "The robust fit reached a loss of %.6g in %d passes.",
                    step.loss,
                    passes,
                )
                weights = _add_fit(model, step, features, share=0.0).weights
                return LinearModel(
                    model.intercept
                    - sum(feature_means[name] * weights[name] for name in weights),
                    weights,
                )
            candidate = _add_fit(model, step, features, step_size)
            next_damping = min(1.0, max(damping / 4 / step_size, 1e-6))
            next_step = compute_step(candidate, next_damping, step.means)
            if next_step.loss <= step.loss * (1 + 1e-12):
                model, step, damping, step_size = (
                    candidate,
                    next_step,
                    next_damping,
                    1.0,
                )
            else:
                step_size /= 3
    raise RuntimeError(f"The robust fit didn't converge in {max_passes} passes.")


def fit_per_category(
    rows: DataFrame, features: Sequence[str] = LINEAR_FEATURES, min_rows: int = 50
) -> DataFrame:
    """Fit a least-squares model for each category with at least ``min_rows`` rows, in a single scan."""
    moments = rows.groupBy("category").agg(*moment_aggregates(features, "amount"))
    return solve_normal_equations(
        moments.filter(F.col("row_count") >= min_rows), ["category"], features
    ).drop("means", "explained")


def category_coefficients(
    fits: DataFrame, features: Sequence[str] = LINEAR_FEATURES
) -> DataFrame:
    """Explode the result of :func:`fit_per_category` into one row per category and term."""
    terms = F.map_from_arrays(
        F.lit(["intercept", *features]), F.array_prepend("weights", F.col("intercept"))
    )
    exploded_df = fits.select(
        "category", "kept", F.explode(terms).alias("term", "coefficient")
    )
    return exploded_df.filter(
        (F.col("term") == "intercept") | F.array_contains("kept", F.col("term"))
    ).drop("kept")


def category_fit_quality(
    rows: DataFrame, fits: LookupTable, features: Sequence[str] = LINEAR_FEATURES
) -> DataFrame:
    """Compute each category's regression metrics from the actual residuals of its rows."""
    scored_df = fits.join(rows).withColumns(
        {"prediction": fitted_value(features), "features_used": F.size("kept")}
    )
    metrics = regression_metrics(scored_df, ["category", "features_used"])
    return metrics.select("category", "row_count", "features_used", "mse", "r2")


def backtest(
    rows: DataFrame,
    first_month: date,
    last_month: date,
    features: Sequence[str] = LINEAR_FEATURES,
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each month in the range with a model fitted on all earlier rows.

    History is scanned once: each month's moments are merged into the fits of all later months.
    """
    first = first_month.replace(day=1)
    last = last_month.replace(day=1)
    rows = rows.select(month_start(), *features, "amount")
    first_test_month = F.greatest(F.add_months("month_start", 1), F.lit(first))
    history = (
        rows.filter(F.col("month_start") < last)
        .groupBy(first_test_month.alias("month_start"))
        .agg(*moment_aggregates(features, "amount"))
        .withColumn(
            "month_start",
            F.explode(
                F.sequence("month_start", F.lit(last), F.expr("INTERVAL 1 MONTH"))
            ),
        )
    )
    fits = solve_normal_equations(
        merge_moments(history, "month_start", features), ["month_start"], features
    ).select(
        "month_start", F.col("row_count").alias("train_rows"), "intercept", "weights"
    )
    # There is only one fit per month in the range, so the fits are small enough to broadcast.
    test_df = rows.filter(F.col("month_start").between(first, last)).join(
        F.broadcast(fits), "month_start"
    )
    metrics = regression_metrics(
        test_df.withColumn("prediction", fitted_value(features)),
        ["month_start", "train_rows"],
    )
    return metrics.withColumnRenamed("row_count", "test_rows")
