"""Aggregations of valid ratings by activity level, genre label, year and genres string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, year

from halfstar.functions.labels import split_genres
from halfstar.functions.ratings import rating_date
from halfstar.functions.stats import power_of_two_bucket, row_count, regularized_mean
from halfstar.operators.entities import sum_by_key, aggregate, compute_rating_totals
from halfstar.operators.joins import lookup_join, materialize_if_large
from halfstar.operators.ranking import add_row_number, top_n_with_ties_per_group
from halfstar.sources.scratch import materialize

# Scores are rounded to this many decimals for ranking, so floating-point summation order cannot affect ranks.
SCORE_DECIMALS = 9


def compute_activity_histogram(ratings: DataFrame) -> DataFrame:
    """Count users and movies by number of ratings (1, 2-3, 4-7, ...), with each bucket's share of all ratings."""

    def compute_histogram(entity: str) -> DataFrame:
        rating_counts = aggregate(ratings, [f"{entity}_id"], n="count(*)")
        bucket = power_of_two_bucket(col("n")).alias("band")
        histogram = aggregate(
            rating_counts, [bucket], n_members="count(*)", n_ratings="sum(n)"
        )
        share = col("n_ratings") / row_count(ratings)
        return histogram.select(lit(entity).alias("entity"), "*", share.alias("share"))

    return compute_histogram("user").union(compute_histogram("movie"))


def compute_label_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating, movie and user counts and the mean rating for each genre label.

    A rating counts toward every label of its movie. Only the distinct user count needs row-level ratings.
    Labels are indexed and packed into 64-bit masks, so a user needs one row per 64 labels instead of one per label.
    """
    labels = movies.select(
        "movie_id", explode(split_genres(col("genres"))).alias("label")
    )
    label_index = add_row_number(labels.select("label").distinct(), ["label"], "number")
    indexed_labels = lookup_join(labels, label_index, "label", "inner")
    label_stats = aggregate(
        compute_rating_totals(ratings, "movie_id").join(indexed_labels, "movie_id"),
        ["number", "label"],
        n_ratings="sum(n_ratings)",
        n_movies="count(*)",
        mean_rating="sum(rating_sum) / sum(n_ratings)",
    )
    word_index = expr("number div 64 AS word")
    mask_sql = "bit_or(shiftleft(1L, int(number % 64)))"
    movie_masks = materialize_if_large(
        aggregate(indexed_labels, ["movie_id", word_index], mask=mask_sql)
    )
    rating_masks = lookup_join(
        ratings.select("user_id", "movie_id"), movie_masks, "movie_id", "inner"
    )
    user_masks = aggregate(rating_masks, ["user_id", "word"], mask="bit_or(mask)")
    set_bits = user_masks.selectExpr(
        "word", "mask", "explode(sequence(0, 63)) AS bit"
    ).filter("bit_get(mask, bit) = 1")
    user_counts = aggregate(
        set_bits, [expr("word * 64 + bit AS number")], n_users="count(*)"
    )
    return label_stats.join(user_counts, "number").select(
        "label", "n_ratings", "n_movies", "n_users", "mean_rating"
    )


def compute_yearly_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating, user and movie counts, mean rating and half-star share per UTC year.

    Ratings with invalid timestamps are grouped under a null year.
    """
    ratings_with_year = ratings.withColumn("rating_year", year(rating_date()))
    aggs = {
        "n": "count(*)",
        "rating_sum": "sum(rating)",
        "n_halves": "count_if(rating != floor(rating))",
    }
    yearly_movie_totals = aggregate(
        ratings_with_year, ["rating_year", "movie_id"], **aggs
    )
    yearly_users = ratings_with_year.select("rating_year", "user_id").distinct()
    return aggregate(
        yearly_movie_totals.unionByName(yearly_users, allowMissingColumns=True),
        ["rating_year"],
        n_ratings="sum(n)",
        n_users="count(user_id)",
        n_movies="count(movie_id)",
        mean_rating="sum(rating_sum) / sum(n)",
        half_star_share="sum(n_halves) / sum(n)",
    )


def get_top_movies_per_genres(
    ratings: DataFrame, movies: DataFrame, penalty: float, n: int = 10
) -> DataFrame:
    """Return the top ``n`` movies for each genres string, including ties.

    A movie's ``score`` is its mean rating shrunk toward the mean of its genres string,
    so that a single five-star rating is not enough to rank first.
    """
    per_movie = materialize_if_large(
        compute_rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")
    )
    genres_means = sum_by_key(
        per_movie, ["genres"], ["n_ratings", "rating_sum"]
    ).select("genres", (col("rating_sum") / col("n_ratings")).alias("genres_mean"))
    score = expr(
        "genres_mean + "
        + regularized_mean("rating_sum - n_ratings * genres_mean", "n_ratings", penalty)
    )
    scored = lookup_join(
        per_movie, genres_means, "genres", match_nulls=True
    ).withColumns({"score": score, "level": F.round(score, SCORE_DECIMALS)})
    top_movies = top_n_with_ties_per_group(materialize(scored), ["genres"], "level", n)
    return top_movies.select(
        "movie_id", "title", "genres", "n_ratings", "score", "place"
    )
