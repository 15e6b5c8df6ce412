"""Command-line interface: ``python -m halfstar <job> ...``. Each job's parameters become its CLI options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from halfstar.models.blend import BlendModel
from halfstar.models.settings import (
    DEFAULT_PENALTY,
    EQUAL_WEIGHTS,
    ModelConfig,
    BlendWeights,
)
from halfstar.plans import (
    ledger,
    load,
    matrix,
    merge,
    report,
    retrain,
    split,
    study,
    training,
)
from halfstar.queries.catalog import get_all_queries
from halfstar.queries.inputs import read_ratings_and_movies, read_train_probe_and_movies
from halfstar.session import build_session
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.store import TableStore, publish_tables
from halfstar.sources.tables import SCHEMAS, read_table, stream_folder
from halfstar.streaming import ingest, scoring, statistics
from halfstar.streaming.runner import StreamOptions


def _run_study(
    spark: SparkSession,
    archives: str,
    ratings_member: str,
    movies_member: str,
    fraction: float,
    seed: int,
    output: str,
) -> None:
    """Load zip archives, profile and split the ratings, tune all models and select the best."""
    study.run_study(
        spark,
        archives,
        output,
        study.StudyOptions(ratings_member, movies_member, fraction, seed),
    )


def _load_archives(
    spark: SparkSession,
    archives: str,
    ratings_member: str,
    movies_member: str,
    output: str,
) -> None:
    """Load zip archives into a ratings table enriched with title and genres."""
    load.load_archives(spark, archives, output, ratings_member, movies_member)


def _load_text(
    spark: SparkSession, rating_files: str, movie_files: str, output: str
) -> None:
    """Load text files into a ratings table enriched with title and genres."""
    load.load_text_files(spark, rating_files, movie_files, output)


def _load_incremental(spark: SparkSession, tables: str, output: str) -> None:
    """Incrementally load the rating_archives rows not yet recorded in the ledger."""
    ledger.load_new_archives(read_table(spark, tables, "rating_archives"), output)


def _build_report(
    spark: SparkSession, tables: str, fraction: float, seed: int, output: str
) -> None:
    """Compute previews, top-N lists, the rating distribution and the tuning curve."""
    report.build_report(*read_ratings_and_movies(spark, tables), output, fraction, seed)


def _split_ratings(
    spark: SparkSession, tables: str, fraction: float, seed: int, output: str
) -> None:
    """Create a stratified train/validation split."""
    split.split_ratings(*read_ratings_and_movies(spark, tables), output, fraction, seed)


def _compare_models(spark: SparkSession, tables: str, output: str) -> None:
    """Tune the four standard models on the held-out ratings."""
    training.compare_models(*read_train_probe_and_movies(spark, tables), output)


def _fit_model(
    spark: SparkSession, tables: str, weights: BlendWeights, penalty: float, output: str
) -> None:
    """Fit and save one model."""
    training.train_model(
        *read_ratings_and_movies(spark, tables), output, ModelConfig(weights, penalty)
    )


def _predict(spark: SparkSession, tables: str, model: str, output: str) -> None:
    """Predict ratings for the score_requests table using a saved model."""
    training.score_requests(read_table(spark, tables, "score_requests"), model, output)


def _recommend(
    spark: SparkSession, tables: str, model: str, count: int, output: str
) -> None:
    """Recommend the top unrated movies for each user using a saved model."""
    training.recommend_movies(
        BlendModel.load(spark, model),
        read_table(spark, tables, "ratings"),
        output,
        count,
    )


def _merge_ratings(
    spark: SparkSession, tables: str, delivery: str, output: str
) -> None:
    """Merge a batch of feed events into the current ratings, initialized from the input tables on the first run."""
    store = TableStore(spark, output)
    merge.init_ratings_table(store, read_table(spark, tables, "ratings"))
    merge.merge_rating_delivery(
        store, delivery, spark.read.schema(SCHEMAS["rating_feed"]).parquet(delivery)
    )


def _merge_movies(spark: SparkSession, tables: str, delivery: str, output: str) -> None:
    """Merge a batch of movie changes into the current catalog, initialized from the input tables on the first run."""
    store = TableStore(spark, output)
    merge.init_catalog_table(store, read_table(spark, tables, "movies"))
    merge.merge_movie_delivery(
        store, delivery, spark.read.schema(SCHEMAS["movie_changes"]).parquet(delivery)
    )


def _retrain(
    spark: SparkSession,
    tables: str,
    cycle: str,
    weights: BlendWeights,
    penalty: float,
    output: str,
) -> None:
    """Merge the rating feed and catalog changes, retrain, and promote the new model if it performs no worse."""
    input_dfs = (
        read_table(spark, tables, name)
        for name in ("rating_feed", "movie_changes", "probe_ratings")
    )
    batch = retrain.RetrainCycle(cycle, *input_dfs)
    retrain.retrain_and_promote(
        *read_ratings_and_movies(spark, tables),
        batch,
        output,
        ModelConfig(weights, penalty),
    )
    print(f"live model: {retrain.open_live_version(spark, output).folder}")


def _export_matrix(spark: SparkSession, tables: str, output: str) -> None:
    """Write the ratings and the held-out ratings as sparse matrices with shared indices."""
    matrix.export_matrices(
        read_table(spark, tables, "ratings"),
        read_table(spark, tables, "probe_ratings"),
        output,
    )


def _segment_users(
    spark: SparkSession, tables: str, segments: int, output: str
) -> None:
    """Cluster users into segments by genre preference and profile each segment."""
    training.segment_audience(*read_ratings_and_movies(spark, tables), output, segments)


def _stream_feed(
    spark: SparkSession,
    feed: str,
    tables: str,
    model: str,
    interval: str | None,
    output: str,
) -> None:
    """Stream a feed to update enriched ratings, daily counts, top-N lists, means and the model's daily error."""
    events = stream_folder(spark, feed, "rating_feed")
    movies = read_table(spark, tables, "movies")
    options = StreamOptions(interval)
    active_queries = [
        ingest.enrich_feed(events, movies, f"{output}/enriched", options),
        statistics.count_daily_ratings(events, f"{output}/daily", options),
        statistics.rank_recent_movies(events, f"{output}/top", options=options),
        statistics.maintain_group_means(events, movies, f"{output}/means", options),
        statistics.average_current_ratings(events, f"{output}/current", options),
        scoring.monitor_errors(events, model, f"{output}/errors", options),
    ]
    # Poll each query with a short timeout so that a failure in any of them is raised.
    while active_queries := [
        query for query in active_queries if not query.awaitTermination(1)
    ]:
        pass


def _run_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a predefined query and save its result."""
    publish_tables(output, results=get_all_queries()[name](spark, tables))


def _parse_weights(text: str) -> BlendWeights:
    return BlendWeights(*map(float, text.split(",")))


_JOBS = {
    "study": _run_study,
    "load-archives": _load_archives,
    "load-text": _load_text,
    "load-new": _load_incremental,
    "report": _build_report,
    "split": _split_ratings,
    "compare": _compare_models,
    "fit": _fit_model,
    "predict": _predict,
    "recommend": _recommend,
    "merge-ratings": _merge_ratings,
    "merge-movies": _merge_movies,
    "retrain": _retrain,
    "export-matrix": _export_matrix,
    "segment": _segment_users,
    "follow": _stream_feed,
    "query": _run_query,
}
_OPTIONS = {
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "archives": {"help": "folder of zip files"},
    "ratings_member": {
        "default": RATINGS_MEMBER,
        "help": "name of the ratings file inside each zip",
    },
    "movies_member": {
        "default": MOVIES_MEMBER,
        "help": "name of the movies file inside each zip",
    },
    "rating_files": {"help": "folder of user::movie::rating::time files"},
    "movie_files": {"help": "folder of movie::title::genres files"},
    "tables": {"help": "folder with ratings.parquet, movies.parquet and so on"},
    "delivery": {
        "help": "Parquet file or folder; a path that has been merged before is skipped"
    },
    "feed": {"help": "folder into which Parquet files of feed events are delivered"},
    "interval": {
        "default": None,
        "help": "keep running and look for files this often, such as '1 minute'",
    },
    "model": {"help": "output folder of an earlier fit"},
    "fraction": {
        "type": float,
        "default": 0.1,
        "help": "share of the ratings to hold out",
    },
    "seed": {"type": int, "default": 1, "help": "seed of the split"},
    "weights": {
        "type": _parse_weights,
        "default": EQUAL_WEIGHTS,
        "help": "genres, movie and user weight, such as .2,.3,.5",
    },
    "penalty": {
        "type": float,
        "default": DEFAULT_PENALTY,
        "help": "how strongly biases shrink toward zero",
    },
    "count": {"type": int, "default": 10, "help": "movies per user"},
    "cycle": {
        "help": "name of this refit, such as its date; a finished one is not run again"
    },
    "segments": {"type": int, "default": 10, "help": "most segments to make"},
    "output": {"help": "folder for the job's tables"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job. Options without a default are required."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict user-movie ratings on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the Spark configuration",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            option = _OPTIONS[parameter]
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                required="default" not in option,
                **option,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show its ``results`` and ``figures`` tables if present, and print each output table's location."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    job(spark, **options)
    store = TableStore(spark, options["output"])
    for result_table in ("results", "figures"):
        if result_table in store:
            store.read(result_table).show(truncate=60)
    for table, locations in sorted(store.locations().items()):
        print(f"{table}: {' '.join(locations)}")
