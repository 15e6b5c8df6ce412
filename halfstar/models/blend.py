"""The blend model: a weighted sum of three means plus three regularised biases.

For a given user, movie and genres string, with all statistics computed on training rows only::

    baseline    = w_genres * genres_mean + w_movie * movie_mean + w_user * user_mean
    movie_bias  = sum(rating - baseline)                          / (n_movie  + penalty)
    user_bias   = sum(rating - baseline - movie_bias)             / (n_user   + penalty)
    genres_bias = sum(rating - baseline - movie_bias - user_bias) / (n_genres + penalty)
    prediction  = baseline + movie_bias + user_bias + genres_bias

Each distinct genres string is one category; movies missing from the catalog and null genres share another.
Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import grand_total, regularized_mean, sql_double
from halfstar.models.means import movie_statistics
from halfstar.models.settings import DEFAULT_MODEL_CONFIG, ModelConfig, BlendWeights
from halfstar.operators.entities import aggregate, union_entities
from halfstar.operators.joins import (
    UserMovieRows,
    fits_broadcast,
    lookup_join,
    materialize_if_large,
)
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import Commit, TableStore

# The biases, in the order in which they are fitted.
EFFECTS = ("movie", "user", "genres")
MOVIE_COLUMNS = ["movie_id", "genres", "n_movie", "movie_mean"]
USER_TOTALS = {"n_user": "count(*)", "user_mean": "sum(rating) / count(*)"}


def movie_residual_sum(weights: BlendWeights) -> str:
    """Return SQL for a movie's sum of ``rating - baseline``, computed from its ``means.movie_statistics`` row."""
    return f"n_movie * (movie_mean - {weights.baseline('rater_mean')})"


def user_bias(config: ModelConfig, offset: str) -> str:
    """Return the SQL aggregate for a user's bias. ``offset`` is the movie-side part of each rating's prediction."""
    residual_sum = (
        f"{sql_double(1 - config.weights.user)} * sum(rating) - sum({offset})"
    )
    return regularized_mean(residual_sum, "count(*)", config.penalty)


@dataclass(frozen=True)
class ModelTables:
    """Lookup tables with the count, mean and biases of each user, movie and genres string seen in training."""

    users: DataFrame
    movies: DataFrame
    genres: DataFrame

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join all three tables to rows with a user and a movie id; ``inner`` drops unknown users and movies."""
        # The genres string is only added by the last join that may shuffle the rows.
        joined = UserMovieRows(df).join(self.users, self.movies, how=how)
        return lookup_join(joined, self.genres, "genres", match_nulls=True)


@dataclass(frozen=True)
class BlendModel(ModelTables):
    """A fitted blend model."""

    setting: ModelConfig

    def n_train(self) -> Column:
        """Return the number of training rows as a scalar subquery."""
        return grand_total(self.genres, "n_genres")

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction``; both are null unless the user and the movie occur in training."""
        return self.attach(_pack_request_columns(requests)).selectExpr(
            "request.*", self._baseline(), self._prediction()
        )

    def predict_with_fallback(
        self, requests: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Add ``user_known``, ``movie_known`` and a ``prediction`` for every request.

        A user, movie or genres string without training rows falls back to the global mean and
        zero bias. The genres of an unrated movie are looked up in the ``movies`` catalog.
        """
        unrated = movies.select("movie_id", "genres").join(
            self.movies, "movie_id", "left_anti"
        )
        all_movies = materialize_if_large(
            self.movies.unionByName(unrated, allowMissingColumns=True)
        )
        joined = ModelTables(self.users, all_movies, self.genres).attach(
            _pack_request_columns(requests)
        )
        global_mean = aggregate(
            self.genres, [], mean="sum(n_genres * genres_mean) / sum(n_genres)"
        )
        imputed = joined.withColumn("overall_mean", global_mean.scalar()).selectExpr(
            "request",
            "n_user IS NOT NULL AS user_known",
            "n_movie IS NOT NULL AS movie_known",
            *(
                f"coalesce({effect}_mean, overall_mean) AS {effect}_mean"
                for effect in EFFECTS
            ),
            *(f"zeroifnull({effect}_bias) AS {effect}_bias" for effect in EFFECTS),
        )
        return imputed.selectExpr(
            "request.*", "user_known", "movie_known", self._prediction()
        )

    def score(self, test: DataFrame) -> DataFrame:
        """Score test rows with a known user and movie, returning ids, rating, model columns, prediction and ``error``."""
        known = self.attach(test.select(*USER_MOVIE_KEY, "rating"), "inner")
        return known.selectExpr(
            "*", self._baseline(), self._prediction(), "rating - prediction AS error"
        )

    def residuals(self, ratings: UserMovieRows) -> DataFrame:
        """Materialize the mean error, as ``residual``, for each pair of a known user and movie.

        The model is reduced to one term per user and one per movie, so each join adds a single column.
        """
        weights = self.setting.weights
        user_term = f"{sql_double(weights.user)} * user_mean + user_bias AS of_user"
        movie_term = f"{weights.movie_part()} + movie_bias + genres_bias AS of_movie"
        movies_with_genres = lookup_join(
            self.movies, self.genres, "genres", match_nulls=True
        )
        movies = materialize_if_large(
            movies_with_genres.selectExpr("movie_id", movie_term)
        )
        users = self.users.selectExpr("user_id", user_term)
        residuals = ratings.pair_means(
            users, movies, residual="rating - of_user - of_movie"
        )
        release(movies)
        return residuals

    def entities(self) -> DataFrame:
        """Return the model as one table: entity, entity_id, genres, n_ratings, mean_rating and bias."""
        tables = (
            table.selectExpr(
                "*",
                f"n_{effect} AS n_ratings",
                f"{effect}_mean AS mean_rating",
                f"{effect}_bias AS bias",
            )
            for effect, table in (
                ("user", self.users),
                ("movie", self.movies),
                ("genres", self.genres),
            )
        )
        return union_entities(*tables, "n_ratings", "mean_rating", "bias")

    def write_to(self, commit: Commit, **other_tables: DataFrame) -> None:
        """Write the three tables and the model config as part of a larger commit."""
        commit.replace_all(
            users=self.users, movies=self.movies, genres=self.genres, **other_tables
        )
        commit.properties["setting"] = asdict(self.setting)

    def save(self, path: str) -> None:
        """Save the model atomically. Any previous model at ``path`` stays current until the commit succeeds."""
        with TableStore(self.users.sparkSession, path).commit() as commit:
            self.write_to(commit)

    @classmethod
    def read_from(cls, store: TableStore) -> BlendModel:
        """Read the model from an open store."""
        return cls(
            *(store.read(name) for name in ("users", "movies", "genres")),
            cls.saved_setting(store),
        )

    @staticmethod
    def saved_setting(store: TableStore) -> ModelConfig:
        """Read the model's weights and penalty from an open store."""
        saved = store.properties["setting"]
        return ModelConfig(BlendWeights(**saved["weights"]), saved["penalty"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlendModel:
        """Load the latest model saved at ``path``."""
        return cls.read_from(TableStore(spark, path))

    def _baseline(self) -> str:
        return f"{self.setting.weights.baseline()} AS baseline"

    def _prediction(self) -> str:
        return f"{self.setting.weights.baseline()} + movie_bias + user_bias + genres_bias AS prediction"


def _pack_request_columns(requests: DataFrame) -> DataFrame:
    """Pack the caller's columns into a struct to avoid name collisions with the model's columns."""
    return requests.selectExpr(*USER_MOVIE_KEY, "struct(*) AS request")


@dataclass(frozen=True)
class BlendFamily(ModelTables):
    """Several blend models fitted together. The ``i``-th config has the columns ``movie_bias_i`` and so on."""

    settings: Sequence[ModelConfig]

    def errors(self, test: DataFrame) -> DataFrame:
        """Return ``error_i``, rating minus the ``i``-th prediction, for test rows with a known user and movie."""
        error_columns = (
            f"rating - {config.weights.baseline()} - movie_bias_{i} - user_bias_{i} - genres_bias_{i} AS error_{i}"
            for i, config in enumerate(self.settings)
        )
        ratings = test.select(*USER_MOVIE_KEY, "rating")
        if fits_broadcast(self.genres):
            return self.attach(ratings, "inner").selectExpr(*error_columns)
        # Detecting hot genres keys on the joined rows would shuffle the users and movies a second time.
        movies = materialize(
            lookup_join(self.movies, self.genres, "genres", match_nulls=True)
        )
        return (
            UserMovieRows(ratings).join(self.users, movies).selectExpr(*error_columns)
        )


def _fit_movie_biases(
    movie_stats: DataFrame, configs: Sequence[ModelConfig]
) -> DataFrame:
    """For each config, add the movie's sum of ``rating - baseline`` (``excess``) and its bias."""
    columns = []
    for i, config in enumerate(configs):
        columns.append(f"{movie_residual_sum(config.weights)} AS excess_{i}")
        columns.append(
            f"{regularized_mean(f'excess_{i}', 'n_movie', config.penalty)} AS movie_bias_{i}"
        )
    return movie_stats.selectExpr("*", *columns)


def _fit_user_biases(
    ratings: UserMovieRows, per_movie: DataFrame, configs: Sequence[ModelConfig]
) -> DataFrame:
    offsets = (
        f"{config.weights.movie_part()} + movie_bias_{i} AS offset_{i}"
        for i, config in enumerate(configs)
    )
    biases = {
        f"user_bias_{i}": user_bias(config, f"offset_{i}")
        for i, config in enumerate(configs)
    }
    return ratings.stored_per_user(
        per_movie.selectExpr("movie_id", *offsets), **USER_TOTALS, **biases
    )


def _fit_genres_biases(
    ratings: UserMovieRows,
    per_movie: DataFrame,
    per_user: DataFrame,
    configs: Sequence[ModelConfig],
) -> DataFrame:
    """Fit the genres biases. User biases are pre-aggregated per movie, so rating rows need no genres string."""
    sums = {f"raters_{i}": f"sum(user_bias_{i})" for i in range(len(configs))}
    user_bias_sums = aggregate(
        ratings.join(per_user.drop(*USER_TOTALS)), ["movie_id"], **sums
    )
    biases = {
        f"genres_bias_{i}": regularized_mean(
            f"sum(excess_{i} - n_movie * movie_bias_{i} - raters_{i})",
            "n_genres",
            penalty,
        )
        for i, penalty in enumerate(config.penalty for config in configs)
    }
    return aggregate(
        per_movie.join(user_bias_sums, "movie_id"),
        ["genres", "n_genres", "genres_mean"],
        **biases,
    )


def fit_many(
    train: DataFrame | UserMovieRows, movies: DataFrame, configs: Sequence[ModelConfig]
) -> BlendFamily:
    """Fit a few configs in the same four passes over the ratings. For a full grid search, see ``models.sweep``."""
    with (
        nullcontext(train)
        if isinstance(train, UserMovieRows)
        else UserMovieRows(train.select(*USER_MOVIE_KEY, "rating"))
    ) as ratings:
        per_movie = _fit_movie_biases(movie_statistics(ratings, movies), configs)
        per_user = _fit_user_biases(ratings, per_movie, configs)
        per_genres = materialize(
            _fit_genres_biases(ratings, per_movie, per_user, configs)
        )
    bias_columns = (f"movie_bias_{i}" for i in range(len(configs)))
    return BlendFamily(
        per_user,
        per_movie.select(*MOVIE_COLUMNS, *bias_columns),
        per_genres,
        tuple(configs),
    )


def fit(
    train: DataFrame | UserMovieRows,
    movies: DataFrame,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> BlendModel:
    """Fit one blend model to valid ratings; ``movies`` maps each ``movie_id`` to its ``genres``.

    Callers that use the ratings afterwards can pass an open ``UserMovieRows`` to reuse its single shuffle.
    """
    family = fit_many(train, movies, [config])
    renames = {f"{effect}_bias_0": f"{effect}_bias" for effect in EFFECTS}
    return BlendModel(
        *(
            t.withColumnsRenamed(renames)
            for t in (family.users, family.movies, family.genres)
        ),
        config,
    )
