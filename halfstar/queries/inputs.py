"""Input readers and default model helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import filter_valid_ratings
from halfstar.models.blend import BlendModel, fit
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import read_table


def read_ratings_and_movies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read all ratings, including invalid ones, and the movie catalog."""
    return read_table(spark, folder, "ratings"), read_table(spark, folder, "movies")


def read_train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid training ratings."""
    return filter_valid_ratings(read_table(spark, folder, "ratings"))


def read_probe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid probe ratings, a holdout set collected separately for model evaluation."""
    return filter_valid_ratings(read_table(spark, folder, "probe_ratings"))


def read_train_and_movies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid training ratings and the movie catalog."""
    return read_train_ratings(spark, folder), read_table(spark, folder, "movies")


def read_train_probe_and_movies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the valid training ratings, the valid holdout ratings and the movie catalog."""
    return (
        read_train_ratings(spark, folder),
        read_probe_ratings(spark, folder),
        read_table(spark, folder, "movies"),
    )


def fit_default_model(spark: SparkSession, folder: str) -> BlendModel:
    """Fit the equal-weight blend model to the valid training ratings with the default penalty."""
    return fit(*read_train_and_movies(spark, folder))


def fit_and_save_default_model(spark: SparkSession, folder: str) -> str:
    """Fit and save the default model, and return its folder."""
    model_folder = create_scratch_folder(spark, "model")
    fit_default_model(spark, folder).save(model_folder)
    return model_folder
