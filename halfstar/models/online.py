"""Incremental updates to a fitted blend model, without access to its training data.

For each user, movie and genres string, the model reduces to three totals over its ratings: the count, the sum,
and the sum ``explained`` by the other two means and the previously fitted biases. The totals are additive, so
each new batch only contributes its own. Counts and means match a full refit exactly. Biases are approximate until
the next refit, because they ignore how later changes in the other two groups affect earlier ratings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import regularized_mean, sql_double
from halfstar.models.blend import EFFECTS, BlendModel
from halfstar.models.settings import ModelConfig
from halfstar.operators.entities import (
    TOTAL_COLUMNS,
    sum_by_key,
    aggregate,
    compute_rating_totals,
)
from halfstar.operators.joins import lookup_join, join_catalog
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize

# Grouping columns per entity type. The first column is the entity's key.
GROUP_KEYS = {
    "movie": ["movie_id", "genres"],
    "user": ["user_id"],
    "genres": ["genres"],
}
SUM_COLUMNS = [*TOTAL_COLUMNS, "explained"]


def _residual_sum_sql(
    setting: ModelConfig, effect: str, rating_sum: str = "rating_sum"
) -> str:
    """Build SQL for a group's sum of residuals after subtracting its own weighted mean from each rating."""
    return f"{sql_double(1 - getattr(setting.weights, effect))} * ({rating_sum})"


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.selectExpr(f"'{effect}' AS entity", *GROUP_KEYS[effect], *SUM_COLUMNS)
        for effect, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def model_totals(model: BlendModel) -> DataFrame:
    """Convert a model to one table of ``entity`` type, ``movie_id``, ``genres`` or ``user_id``, and the three totals."""

    def compute_totals(effect: str, table: DataFrame) -> DataFrame:
        residual_sum = (
            f"{effect}_bias * (n_{effect} + {sql_double(model.setting.penalty)})"
        )
        sums = table.selectExpr(
            "*", f"n_{effect} AS n_ratings", f"n_{effect} * {effect}_mean AS rating_sum"
        )
        return sums.selectExpr(
            "*",
            f"{_residual_sum_sql(model.setting, effect)} - {residual_sum} AS explained",
        )

    tables = {"movie": model.movies, "user": model.users, "genres": model.genres}
    return _union_tables(
        {effect: compute_totals(effect, table) for effect, table in tables.items()}
    )


def model_from_totals(
    fitted_totals: DataFrame, delta_totals: DataFrame, setting: ModelConfig
) -> BlendModel:
    """Build a model by merging ``fitted_totals`` with the ``delta_totals`` of any number of batches."""
    combined = fitted_totals.withColumn("is_added", lit(False)).unionByName(
        delta_totals.withColumn("is_added", lit(True))
    )

    def build_table(effect: str) -> DataFrame:
        key, *attributes = GROUP_KEYS[effect]
        aggs = {name: f"max_by({name}, is_added)" for name in attributes} | {
            name: f"sum({name})" for name in SUM_COLUMNS
        }
        bias = regularized_mean(
            f"{_residual_sum_sql(setting, effect)} - explained",
            "n_ratings",
            setting.penalty,
        )
        columns = (
            f"n_ratings AS n_{effect}",
            f"rating_sum / n_ratings AS {effect}_mean",
            f"{bias} AS {effect}_bias",
        )
        return aggregate(
            combined.filter(f"entity = '{effect}'"), [key], **aggs
        ).selectExpr(*GROUP_KEYS[effect], *columns)

    return BlendModel(
        build_table("user"), build_table("movie"), build_table("genres"), setting
    )


def added_totals(
    ratings: DataFrame,
    movies: DataFrame,
    current: DataFrame,
    fitted_genres: DataFrame,
    setting: ModelConfig,
) -> DataFrame:
    """Compute the incremental totals for a batch of valid ratings.

    For the batch's users and movies, ``current`` holds ``n_ratings`` and ``rating_sum`` up to and including the
    batch, plus ``n_fitted`` and ``explained`` from the fit alone. When a bias feeds into another effect's total,
    ratings from intermediate batches are assumed to have had average values for the other effects.
    """
    batch = materialize(
        join_catalog(ratings.select(*USER_MOVIE_KEY, "rating"), movies, ["genres"])
    )
    hot_keys = {effect: HotKeys(batch, key) for effect, (key, *_) in GROUP_KEYS.items()}
    all_genres = fitted_genres.select("genres", *TOTAL_COLUMNS).union(
        compute_rating_totals(batch, "genres")
    )
    current_totals = {
        effect: current.filter(f"entity = '{effect}'") for effect in ("movie", "user")
    }
    current_totals["genres"] = materialize(
        sum_by_key(all_genres, ["genres"], TOTAL_COLUMNS)
    )
    global_mean = aggregate(
        current_totals["genres"], [], mean="sum(rating_sum) / sum(n_ratings)"
    ).scalar()

    def join_column(
        df: DataFrame, effect: str, lookup: DataFrame, column_expr: str
    ) -> DataFrame:
        key = GROUP_KEYS[effect][0]
        return lookup_join(
            df,
            lookup.selectExpr(key, column_expr),
            key,
            match_nulls=effect == "genres",
            hot=hot_keys[effect],
        )

    for effect in EFFECTS:
        batch = join_column(
            batch,
            effect,
            current_totals[effect],
            f"rating_sum / n_ratings AS {effect}_mean",
        )
    batch, deltas = (
        materialize(batch.selectExpr("*", f"{setting.weights.baseline()} AS so_far")),
        {},
    )
    for effect in EFFECTS:
        explained_sql = f"sum(so_far - {sql_double(getattr(setting.weights, effect))} * {effect}_mean)"
        sums = aggregate(
            batch,
            GROUP_KEYS[effect],
            n_ratings="count(*)",
            rating_sum="sum(rating)",
            explained=explained_sql,
        )
        deltas[effect] = materialize(sums)
        if effect != EFFECTS[-1]:
            batch_totals = deltas[effect].selectExpr(
                key := GROUP_KEYS[effect][0], "n_ratings AS n_new", "explained AS newly"
            )
            residual_sum = _residual_sum_sql(
                setting, effect, "rating_sum - (n_ratings - n_fitted - n_new) * overall"
            )
            bias = regularized_mean(
                f"{residual_sum} - explained - newly", "n_ratings", setting.penalty
            )
            totals = batch_totals.join(current_totals[effect], key).withColumn(
                "overall", global_mean
            )
            batch = join_column(batch, effect, totals, f"{bias} AS bias")
            batch = batch.withColumn("so_far", col("so_far") + col("bias")).drop("bias")
    return _union_tables(deltas)
