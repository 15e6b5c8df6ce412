"""A random forest over the counts and mean ratings of the user, the movie and the genres string."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import regularized_mean, sql_double
from halfstar.models.means import movie_means
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import UserMovieRows, materialize_if_large
from halfstar.session import run_concurrently, get_min_tasks, estimate_task_count
from halfstar.sources.scratch import materialize, materialize_and_measure, release
from halfstar.sources.store import TableStore

# A mean based on this many ratings is shrunk halfway toward the global mean.
EFFECT_PENALTY = 5.0
FEATURES = [
    "user_effect",
    "movie_effect",
    "genres_effect",
    "joint_effect",
    "user_support",
    "movie_support",
]


def _add_features(
    pairs: DataFrame, overall_mean: float, pair_count: str = "0", pair_mean: str = "0"
) -> DataFrame:
    """Add the feature columns. A training pair's own ratings are excluded to avoid target leakage."""

    def build_effect_sql(entity: str) -> str:
        mean_sql = sql_double(overall_mean)
        residual_sum = f"n_{entity} * ({entity}_mean - {mean_sql}) - {pair_count} * ({pair_mean} - {mean_sql})"
        return f"{regularized_mean(residual_sum, f'n_{entity} - {pair_count}', EFFECT_PENALTY)} AS {entity}_effect"

    return pairs.selectExpr(
        "*",
        *map(build_effect_sql, ("user", "movie", "genres")),
        "user_effect + movie_effect AS joint_effect",
        f"n_user - {pair_count} AS user_support",
        f"n_movie - {pair_count} AS movie_support",
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


@dataclass(frozen=True)
class ForestModel:
    """The training statistics and the forest fitted on them; ``forest`` is None if the training set was empty."""

    users: DataFrame
    movies: DataFrame
    overall_mean: float
    forest: RandomForestRegressionModel | None

    def predict_pairs(self, requests: DataFrame) -> DataFrame:
        """Return ``movie_mean`` and ``prediction`` for each distinct pair whose user and movie occur in training."""
        known = UserMovieRows(requests.select(*USER_MOVIE_KEY).distinct()).join(
            self.users, self.movies
        )
        if self.forest is None:
            return known.selectExpr(
                *USER_MOVIE_KEY, "movie_mean", "movie_mean AS prediction"
            )
        predictions = self.forest.transform(
            _assemble_features(_add_features(known, self.overall_mean))
        )
        return predictions.select(*USER_MOVIE_KEY, "movie_mean", "prediction")

    def save(self, path: str) -> None:
        """Save the statistics and the trees in a single commit."""
        with TableStore(self.users.sparkSession, path).commit() as commit:
            trees_dir = self.forest and commit.new_subfolder("trees")
            writes = [partial(commit.replace_all, users=self.users, movies=self.movies)]
            if trees_dir:
                writes.append(
                    partial(self.forest.save, f"{commit.store.folder}/{trees_dir}")
                )
            run_concurrently(self.users.sparkSession, *writes)
            commit.properties.update(overall_mean=self.overall_mean, trees=trees_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load the latest model saved at ``path``."""
        store = TableStore(spark, path)
        users = store.read("users")
        movies = store.read("movies")
        trees_dir = store.properties["trees"]
        forest = trees_dir and RandomForestRegressionModel.load(
            f"{store.folder}/{trees_dir}"
        )
        return cls(users, movies, store.properties["overall_mean"], forest)


def fit_forest(
    train: DataFrame,
    movies: DataFrame,
    n_trees: int = 12,
    max_depth: int = 6,
    seed: int = 1,
) -> ForestModel:
    """Fit a random forest to valid ratings, with one training example per user-movie pair."""
    spark = train.sparkSession
    per_user = aggregate(train, ["user_id"], n_user="count(*)", user_mean="avg(rating)")
    totals = {
        "n_ratings": "sum(n_user)",
        "overall_mean": "sum(n_user * user_mean) / sum(n_user)",
    }
    (user_stats, metrics), movie_stats = run_concurrently(
        spark,
        partial(materialize_and_measure, per_user, **totals),
        lambda: materialize(movie_means(train, movies).drop("genres")),
    )
    if metrics["overall_mean"] is None:
        return ForestModel(user_stats, movie_stats, 0.0, None)

    pairs = materialize_if_large(
        aggregate(train, USER_MOVIE_KEY, n_pair="count(*)", rating="avg(rating)")
    )
    features = _add_features(
        UserMovieRows(pairs).join(user_stats, movie_stats),
        metrics["overall_mean"],
        "n_pair",
        "rating",
    )
    # Size partitions by row count, not file size: an example is many times larger in MLlib's cache than on disk.
    n_tasks = estimate_task_count(spark, metrics["n_ratings"])
    partition_columns = (
        [f"int(pmod(xxhash64(user_id, movie_id), {n_tasks})) AS task"]
        if n_tasks > get_min_tasks(spark)
        else []
    )
    # Materialize first, because MLlib scans its input several times before caching it.
    examples = materialize(
        features.selectExpr(
            "rating",
            *partition_columns,
            *(f"float({name}) AS {name}" for name in FEATURES),
        )
    )
    partitioned = (
        examples.repartitionById(n_tasks, "task") if partition_columns else examples
    )
    estimator = RandomForestRegressor(
        labelCol="rating",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    forest = estimator.fit(_assemble_features(partitioned))
    release(pairs, examples)
    return ForestModel(user_stats, movie_stats, metrics["overall_mean"], forest)
