"""K-core filtering: the largest subgraph of users and movies in which every node has at least k neighbors."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.joins import UserMovieRows, materialize_if_large
from halfstar.sources.scratch import materialize, materialize_and_measure, release


@dataclass(frozen=True)
class KCore:
    """The users and movies in the k-core, each with ``n_links``, its degree within the core."""

    users: DataFrame
    movies: DataFrame

    def members(self) -> DataFrame:
        """Return users and movies as one DataFrame of ``entity``, ``entity_id`` and ``n_links``."""
        users = self.users.select(
            lit("user").alias("entity"), col("user_id").alias("entity_id"), "n_links"
        )
        return users.union(self.movies.select(lit("movie"), "movie_id", "n_links"))

    def restrict(self, ratings: DataFrame) -> DataFrame:
        """Keep the ratings whose user and movie are both in the core."""
        return (
            UserMovieRows(ratings)
            .join(self.movies, self.users, how="left_semi")
            .select(*ratings.columns)
        )


def compute_k_core(ratings: DataFrame, min_links: int = 20) -> KCore:
    """Alternately prune users and movies with degree below ``min_links`` until convergence.

    Degrees are updated incrementally by subtracting the edges of the nodes just pruned.
    Few nodes are pruned after the first iterations, so the edges are still scanned but no longer shuffled.
    """
    edges = UserMovieRows(materialize(ratings.select(*USER_MOVIE_KEY).distinct()))
    below_min_degree = f"n_links < {min_links}"
    degrees = {
        key: edges.rows.groupBy(key).agg(count("*").alias("n_links"))
        for key in USER_MOVIE_KEY
    }
    degrees["user_id"] = materialize(degrees["user_id"])
    nodes = dict(degrees)
    for prune_key, neighbor_key in cycle([USER_MOVIE_KEY, USER_MOVIE_KEY[::-1]]):
        pruned = materialize_if_large(
            nodes[prune_key].filter(below_min_degree).select(prune_key)
        )
        nodes[prune_key] = nodes[prune_key].filter(f"NOT {below_min_degree}")
        decrements = (
            edges.join(pruned, how="left_semi")
            .groupBy(neighbor_key)
            .agg(count("*").alias("n_lost"))
        )
        updated = (
            nodes[neighbor_key]
            .join(decrements, neighbor_key, "left")
            .selectExpr(neighbor_key, "n_links - zeroifnull(n_lost) AS n_links")
        )
        nodes[neighbor_key], metrics = materialize_and_measure(
            updated, n_weak=f"count_if({below_min_degree})"
        )
        release(pruned, degrees[neighbor_key])
        degrees[neighbor_key] = nodes[neighbor_key]
        if not metrics["n_weak"]:
            break
    release(edges.rows)
    return KCore(nodes["user_id"], nodes["movie_id"])
