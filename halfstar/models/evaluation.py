"""Model evaluation: error metrics, breakdowns by segment and uncertainty estimates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, floor

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import power_of_ten_bucket, rmse, row_count, sql_double
from halfstar.models.blend import EFFECTS, BlendModel, fit_many
from halfstar.models.settings import (
    DEFAULT_PENALTY,
    STANDARD_MODEL_CONFIGS,
    ModelConfig,
    BlendWeights,
)
from halfstar.operators.entities import aggregate
from halfstar.sources.scratch import materialize_and_measure, release
from halfstar.sources.tables import create_small_table

ERROR_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
_ERROR_BINS = 4_000


def evaluate(model: BlendModel, test: DataFrame) -> DataFrame:
    """Return one row with ``n_train``, ``n_tested``, ``n_unseen`` (rows that could not be scored) and ``rmse``."""
    metrics = aggregate(model.score(test), [], n_tested="count(*)", rmse=rmse())
    n_unseen = row_count(test) - col("n_tested")
    return metrics.select(
        model.n_train().alias("n_train"), "n_tested", n_unseen.alias("n_unseen"), "rmse"
    )


def error_by_genres(scored: DataFrame) -> DataFrame:
    """Compute the mean error and RMSE per genres string. ``scored`` is the output of ``BlendModel.score``."""
    return aggregate(
        scored, ["genres"], n_tested="count(*)", mean_error="avg(error)", rmse=rmse()
    )


def error_by_support(scored: DataFrame) -> DataFrame:
    """Compute the RMSE with and without biases, bucketed by the user's and the movie's training rating counts."""
    buckets = [
        power_of_ten_bucket(col(f"n_{entity}")).alias(f"{entity}_band")
        for entity in ("user", "movie")
    ]
    return aggregate(
        scored,
        buckets,
        n_tested="count(*)",
        rmse=rmse(),
        baseline_rmse=rmse("rating - baseline"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute the mean predicted and actual rating per half-star prediction bin, including bins outside the scale."""
    return aggregate(
        scored,
        [expr("floor(prediction * 2) / 2 AS bin_start")],
        n_tested="count(*)",
        mean_prediction="avg(prediction)",
        mean_rating="avg(rating)",
        rmse=rmse(),
    )


def error_quantiles(
    scored: DataFrame, probabilities: Sequence[float] = ERROR_PROBABILITIES
) -> DataFrame:
    """Return approximate quantiles of the absolute error as ``probability`` and ``abs_error``."""
    probabilities_sql = f"array({', '.join(map(sql_double, probabilities))})"
    quantiles = scored.selectExpr(
        f"percentile_approx(abs(error), {probabilities_sql}, {QUANTILE_ACCURACY}) AS quantiles"
    )
    exploded = quantiles.selectExpr(
        "quantiles", f"posexplode({probabilities_sql}) AS (position, probability)"
    )
    return exploded.selectExpr("probability", "get(quantiles, position) AS abs_error")


def bootstrap_interval(
    scored: DataFrame, level: float = 0.95, n_resamples: int = 2_000, seed: int = 1
) -> DataFrame:
    """Return one row with ``n_tested``, ``rmse`` and its percentile bootstrap confidence interval.

    RMSE depends only on the absolute errors, so Spark reduces the test rows to a fine-grained
    histogram over their range. Resampling rows is then a multinomial draw over a few thousand
    bins, whose cost is independent of the row count.
    """
    abs_errors = scored.selectExpr("abs(error) AS error")
    abs_errors, error_range = materialize_and_measure(
        abs_errors, low="zeroifnull(min(error))", width="max(error) - min(error)"
    )
    error_bin = floor(
        (col("error") - error_range["low"]) / (error_range["width"] or 1) * _ERROR_BINS
    ).alias("bin")
    histogram = (
        aggregate(abs_errors, [error_bin], n="count(*)", square="avg(error * error)")
        .toArrow()
        .sort_by("bin")
    )
    release(abs_errors)
    counts = histogram["n"].to_numpy()
    bin_mse = histogram["square"].to_numpy()
    n_tested = int(counts.sum())
    estimates = [None] * 3
    if n_tested:
        resampled_sse = (
            np.random.default_rng(seed).multinomial(
                n_tested, counts / n_tested, n_resamples
            )
            @ bin_mse
        )
        interval = np.quantile(resampled_sse, [(1 - level) / 2, (1 + level) / 2])
        estimates = np.sqrt(np.array([counts @ bin_mse, *interval]) / n_tested)
    schema = "n_tested bigint, rmse double, rmse_low double, rmse_high double"
    return create_small_table(scored.sparkSession, [(n_tested, *estimates)], schema)


def paired_differences(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    configs: Mapping[int, ModelConfig] = STANDARD_MODEL_CONFIGS,
) -> DataFrame:
    """For each pair of models, compute the mean paired difference in squared error and its standard error.

    A difference of more than about two standard errors is unlikely to be due to chance.
    """
    model_ids = sorted(configs)
    errors = fit_many(
        train, movies, [configs[model_id] for model_id in model_ids]
    ).errors(test)
    comparisons = []
    for (i, a), (j, b) in combinations(enumerate(model_ids), 2):
        difference = f"error_{i} * error_{i} - error_{j} * error_{j}"
        comparisons.append(
            f"""struct({a} AS model_a, {b} AS model_b, count(*) AS n_tested, avg({difference}) AS mean_difference,
                       try_divide(stddev_samp({difference}), sqrt(count(*))) AS std_error)"""
        )
    return errors.selectExpr(
        f"array({', '.join(comparisons)}) AS comparisons"
    ).selectExpr("inline(comparisons)")


def stepwise_errors(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalties: Sequence[float] = (0.0, DEFAULT_PENALTY),
) -> DataFrame:
    """For each penalty (``lam``), compute the ``rmse`` of the global mean plus the first ``n_effects`` biases."""
    global_mean = sql_double(train.agg(avg("rating")).first()[0] or 0)
    # On mean-centred ratings, a blend with zero weights has the global mean as its baseline.
    train, test = (
        df.selectExpr(*USER_MOVIE_KEY, f"rating - {global_mean} AS rating")
        for df in (train, test)
    )
    family = fit_many(
        train,
        movies,
        [ModelConfig(BlendWeights(0, 0, 0), penalty) for penalty in penalties],
    )
    steps = []
    for i, penalty in enumerate(penalties):
        for n_effects in range(len(EFFECTS) + 1):
            error = " - ".join(
                ["rating", *(f"{effect}_bias_{i}" for effect in EFFECTS[:n_effects])]
            )
            steps.append(
                f"struct({sql_double(penalty)} AS lam, {n_effects} AS n_effects, {rmse(error)} AS rmse)"
            )
    return (
        family.attach(test, "inner")
        .selectExpr(f"array({', '.join(steps)}) AS steps")
        .selectExpr("inline(steps)")
    )
