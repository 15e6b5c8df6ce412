"""Data profiling for a ratings table: counts, top-N rankings, the rating distribution and missing values.

All rows are counted, including invalid ones, and null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from halfstar.functions.labels import movie_label, percent_label
from halfstar.functions.ratings import RATING_COLUMNS, rating_is_missing
from halfstar.functions.stats import grand_total, row_count
from halfstar.operators.entities import sum_by_key, aggregate, union_entities
from halfstar.operators.ranking import top_n_with_ties
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

JOINED_COLUMNS = [*RATING_COLUMNS, "title", "genres"]
PREVIEW_ORDER = ["user_id", "movie_id", "ts", "rating"]
PREVIEW_ROWS = 6
DEFAULT_TOP_N = 10


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return aggregate(df, keys, n_ratings="count(*)")


def _share_of_total(counts: DataFrame) -> Column:
    return (col("n_ratings") / grand_total(counts, "n_ratings")).alias("share")


def count_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per ``user_id``."""
    return _count_by(ratings, "user_id")


def count_ratings_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per ``movie_id``, with title and genres. Pre-aggregating shrinks the join and avoids skew."""
    return _count_by(ratings, "movie_id").join(
        movies.select("movie_id", "title", "genres"), "movie_id", "left"
    )


def count_ratings_by_genres(movie_counts: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per genres string, without splitting it into individual genres."""
    return sum_by_key(movie_counts, ["genres"], ["n_ratings"])


def count_ratings_by_value(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and the null counts of ``user_id`` and ``ts`` per rating value, treating NaN as null."""
    rating_value = when(~rating_is_missing(), col("rating")).alias("rating")
    null_counts = {
        f"no_{name}": f"count_if({name} IS NULL)" for name in ("user_id", "ts")
    }
    return aggregate(ratings, [rating_value], n_ratings="count(*)", **null_counts)


def get_top_users(user_counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most active users, including ties, with their combined rating count as ``top_total``."""
    top = top_n_with_ties(user_counts, "n_ratings", n)
    return top.withColumn("top_total", grand_total(top, "n_ratings"))


def top_movies(movie_counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most rated movies, including ties, with an id and title label and their share of all ratings."""
    label = movie_label(col("movie_id"), col("title")).alias("label")
    top = top_n_with_ties(movie_counts, "n_ratings", n)
    return top.select(
        "movie_id", label, "n_ratings", _share_of_total(movie_counts), "place"
    )


def get_top_genres(movie_counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most rated genres strings, including ties, with their share of all ratings."""
    counts = count_ratings_by_genres(movie_counts)
    return top_n_with_ties(counts, "n_ratings", n).select(
        "genres", "n_ratings", _share_of_total(counts), "place"
    )


def compute_rating_distribution(value_counts: DataFrame) -> DataFrame:
    """Return the count, share and percentage label of each rating value."""
    label = percent_label(col("n_ratings"), col("n_rows")).alias("label")
    with_total = value_counts.withColumn(
        "n_rows", grand_total(value_counts, "n_ratings")
    )
    return with_total.select(
        "rating", "n_ratings", (col("n_ratings") / col("n_rows")).alias("share"), label
    )


@dataclass(frozen=True)
class RatingCounts:
    """Rating counts per user, movie and rating value, from which all profile metrics are derived."""

    users: DataFrame
    movies: DataFrame
    values: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame) -> RatingCounts:
        """Build the counts from ratings and a separate movie catalog."""
        return cls(
            count_ratings_by_user(ratings),
            count_ratings_by_movie(ratings, movies),
            count_ratings_by_value(ratings),
        )

    @classmethod
    def of_joined(cls, joined: DataFrame) -> RatingCounts:
        """Build the counts from ratings that already include ``title`` and ``genres``."""
        return cls(
            count_ratings_by_user(joined),
            _count_by(joined, "movie_id", "title", "genres"),
            count_ratings_by_value(joined),
        )

    def stored(self) -> RatingCounts:
        """Materialize the counts so that downstream metrics do not rescan the ratings."""
        writes = (
            partial(materialize, table)
            for table in (self.users, self.movies, self.values)
        )
        return RatingCounts(*run_concurrently(self.users.sparkSession, *writes))

    def shares(self) -> DataFrame:
        """Return the rating count and share of all ratings for every user, movie and genres string."""
        entity_counts = union_entities(
            self.users, self.movies, count_ratings_by_genres(self.movies), "n_ratings"
        )
        return entity_counts.select("*", _share_of_total(self.values))

    def missing_cells(self) -> DataFrame:
        """Return one row per column of the joined ratings, with its count of null or NaN values."""
        by_column = self._gaps().unpivot(
            "n_rows", JOINED_COLUMNS, "column_name", "n_missing"
        )
        return by_column.select("column_name", "n_missing", "n_rows")

    def summary(self) -> DataFrame:
        """Return one row with the joined ratings' shape, distinct counts, top users' total and missing value count."""
        return self._gaps().select(
            "n_rows",
            lit(len(JOINED_COLUMNS)).alias("n_columns"),
            row_count(self.users).alias("n_users"),
            row_count(self.movies.select("movie_id").distinct()).alias("n_movies"),
            row_count(self.movies.select("genres").distinct()).alias("n_genres"),
            row_count(self.values).alias("n_rating_values"),
            grand_total(
                top_n_with_ties(self.users, "n_ratings", DEFAULT_TOP_N), "n_ratings"
            ).alias("top_users_ratings"),
            expr(" + ".join(JOINED_COLUMNS)).alias("missing_cells"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the summary, the three top-N rankings and the rating distribution, keyed by table name."""
        return {
            "profile": self.summary(),
            "top_users": get_top_users(self.users),
            "top_movies": top_movies(
                sum_by_key(self.movies, ["movie_id", "title"], ["n_ratings"])
            ),
            "top_genres": get_top_genres(self.movies),
            "rating_distribution": compute_rating_distribution(self.values),
        }

    def _gaps(self) -> DataFrame:
        """Return one row with ``n_rows`` and each column's missing value count under that column's name."""

        def null_count_sql(column: str) -> str:
            return f"if({column} IS NULL, n_ratings, 0) AS {column}"

        movie_nulls = self.movies.selectExpr(
            *map(null_count_sql, ("movie_id", "title", "genres"))
        )
        rating_nulls = self.values.selectExpr(
            "n_ratings AS n_rows",
            "no_user_id AS user_id",
            null_count_sql("rating"),
            "no_ts AS ts",
        )
        null_counts = rating_nulls.unionByName(movie_nulls, allowMissingColumns=True)
        return sum_by_key(null_counts, [], null_counts.columns).fillna(0)


def get_first_rows(
    df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows in ascending order with nulls last, numbered by ``row_no``."""
    first_rows = df.orderBy(*(asc_nulls_last(column) for column in order_by)).limit(n)
    sort_key = struct(
        *(field for column in order_by for field in (isnull(column), col(column)))
    )
    sorted_rows = sort_array(
        collect_list(struct(sort_key.alias("key"), struct("*").alias("row")))
    )
    numbered = first_rows.agg(sorted_rows.alias("rows")).select(posexplode("rows.row"))
    return numbered.select((col("pos") + 1).alias("row_no"), "col.*")


def preview_joined(
    ratings: DataFrame, movies: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` ratings with title and genres, filtering the catalog to their movies before the join."""
    first_rows = get_first_rows(ratings, PREVIEW_ORDER, n)
    preview = ratings.sparkSession.createDataFrame(
        first_rows.toArrow(), first_rows.schema
    )
    matched_movies = movies.join(broadcast(preview), "movie_id", "left_semi")
    return preview.join(broadcast(matched_movies), "movie_id", "left").select(
        "row_no", *JOINED_COLUMNS
    )
