"""Permutation feature importance for the boosted model."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.ml.boosted import BoostedModel
from hemline.ml.evaluation import aggregate_amount_stats, regression_metrics_from_stats
from hemline.ml.features import (
    TEST,
    filter_complete_rows,
    deterministic_uniform,
    log_amount,
    with_split,
)
from hemline.runtime import create_local_dataframe, staged

_QUANTILES = 200
_BASELINE_KEY = "(none)"


def feature_importance(
    model: BoostedModel, detail: DataFrame, seed: int = 7
) -> DataFrame:
    """Rank features by permutation importance: the increase in test MSE of log amounts when each is randomised.

    ``importance`` is a feature's share of the total increase. ``split_gain`` is its share of the trees'
    split gain, which is biased towards high-cardinality features. Values are sampled from a feature's
    quantiles instead of permuting rows, so all features are evaluated in a single scan.
    """
    test_df = model.encoding.join(
        with_split(filter_complete_rows(detail)).filter(F.col("split") == TEST)
    )
    with staged(
        test_df.select("line_id", log_amount().alias("amount"), *model.features)
    ) as staged_df:
        errors = _compute_permutation_errors(model, staged_df, seed)

    mse_increases = {
        name: errors.get(name, 0.0) - errors.get(_BASELINE_KEY, 0.0)
        for name in model.features
    }
    gains = dict(zip(model.features, model.trees.featureImportances.toArray()))
    total_increase = sum(max(increase, 0.0) for increase in mse_increases.values())
    ranked = [
        {
            "feature": name,
            "importance": (
                max(mse_increases[name], 0.0) / total_increase
                if total_increase
                else 0.0
            ),
            "log_mse_rise": mse_increases[name],
            "split_gain": gains[name],
            "position": rank,
        }
        for rank, name in enumerate(
            sorted(
                model.features, key=lambda name: (-mse_increases[name], -gains[name])
            ),
            1,
        )
    ]
    schema = "feature string, importance double, log_mse_rise double, split_gain double, position int"
    return create_local_dataframe(detail.sparkSession, ranked, schema)


def _compute_permutation_errors(
    model: BoostedModel, df: DataFrame, seed: int
) -> dict[str, float]:
    """Return the MSE of the log ``amount`` with each feature randomised in turn, plus the baseline MSE."""
    probabilities = F.expr(
        f"array{tuple((i + 0.5) / _QUANTILES for i in range(_QUANTILES))}"
    )
    quantiles = df.agg(
        *(F.percentile_approx(name, probabilities) for name in model.features)
    ).first()
    quantile_index = F.floor(deterministic_uniform(seed) * _QUANTILES).cast("int")
    perturbed_df = df.withColumn(
        "scrambled", F.explode(F.lit([_BASELINE_KEY, *model.features]))
    ).withColumns(
        {
            name: F.when(
                F.col("scrambled") == name,
                F.lit(np.array(values, dtype=float))[quantile_index],
            ).otherwise(F.col(name))
            for name, values in zip(model.features, quantiles)
            if values
        }
    )
    amount_stats = aggregate_amount_stats(perturbed_df, ["scrambled", *model.features])
    metrics = regression_metrics_from_stats(
        model.predict_logs(amount_stats), ["scrambled"]
    )
    return dict(metrics.select("scrambled", "mse").collect())
