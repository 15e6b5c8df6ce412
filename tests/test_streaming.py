"""Streaming jobs produce the same result regardless of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar import cli
from halfstar.queries import live
from halfstar.queries.inputs import read_probe_ratings, fit_and_save_default_model
from halfstar.queries.sql import LIVE_CTE, TRAIN_CTE, build_entity_aggregates_sql
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table, stream_folder, stream_table
from halfstar.streaming import ingest, runner, scoring, statistics
from tests import brute_force
from tests.compare import assert_rows, assert_same_table, run_sql, session_settings
from tests.made_up import (
    NEW_YEAR,
    EDGE_CASE_RATING_LINES,
    make_arrow_table,
    make_edge_case_tables,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def model_folder(spark, awkward_folder):
    return fit_and_save_default_model(spark, awkward_folder)


def write_micro_batch(folder: Path, table: str, rows: list[tuple]) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@contextmanager
def unreadable(output: Path, *tables: str):
    """Temporarily corrupt the Parquet files of the given tables, restoring them after the block."""
    contents = {
        file: file.read_bytes()
        for table in tables
        for file in (output / table).rglob("*.parquet")
    }
    assert bool(contents) == bool(tables)
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Run a job on randomly ordered input, fail it between its first commit and Spark's checkpoint, then restart it.

    The tables in ``corrupted_tables`` are deliberately corrupted during the restart, so the job fails
    if a micro-batch reads their existing data.
    """

    def inject_failure(*_):
        raise InterruptedError("stopped by the test")

    def run_with_restart(start_query, table="rating_feed", corrupted_tables=()):
        rows = make_edge_case_tables()[table]
        folder = tmp_path / "in"
        output = str(tmp_path / "out")
        random.Random(2).shuffle(rows)
        write_micro_batch(folder, table, rows[::2])
        stream = stream_folder(spark, str(folder), table)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(runner, "release", inject_failure)
            start_query(stream, output).awaitTermination()
        write_micro_batch(folder, table, rows[1::2])
        with unreadable(Path(output), *corrupted_tables):
            start_query(stream, output).awaitTermination()
        return TableStore(spark, output)

    return run_with_restart


def test_enriched_ratings(spark, awkward_folder, interrupted):
    movies = read_table(spark, awkward_folder, "movies")
    store = interrupted(lambda feed, output: ingest.enrich_feed(feed, movies, output))
    assert_same_table(
        store.read("ratings"), run_sql(live.STREAM_ENRICH_RATINGS_SQL, awkward_folder)
    )


def test_daily_distribution(awkward_folder, interrupted):
    result = statistics.read_daily_distribution(
        interrupted(statistics.count_daily_ratings)
    )
    assert_same_table(
        result, run_sql(live.STREAM_RATING_DISTRIBUTION_SQL, awkward_folder)
    )


def test_top_movies(awkward_folder, interrupted):
    result = interrupted(statistics.rank_recent_movies).read("top_movies")
    assert_same_table(result, run_sql(live.STREAM_TOP_MOVIES_SQL, awkward_folder))


def test_group_means(spark, awkward_folder, interrupted):
    movies = read_table(spark, awkward_folder, "movies")
    store = interrupted(
        lambda feed, output: statistics.maintain_group_means(feed, movies, output),
        corrupted_tables=["group_totals"],
    )
    expected = run_sql(live.STREAM_GROUP_MEANS_SQL, awkward_folder)
    assert_same_table(statistics.get_live_group_means(store), expected)
    statistics.GROUP_TOTALS.condense(store)
    assert store.read("group_totals").count() == expected.num_rows
    assert_same_table(statistics.get_live_group_means(store), expected)


def test_current_movie_means(awkward_folder, interrupted):
    result = statistics.get_current_movie_means(
        interrupted(
            statistics.average_current_ratings, corrupted_tables=["movie_totals"]
        )
    )
    assert_same_table(
        result, run_sql(live.STREAM_CURRENT_MOVIE_MEANS_SQL, awkward_folder)
    )


def test_user_movie_state_is_bucketed_and_survives_shuffle_partition_change(
    spark, tmp_path
):
    folder = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def process_events_and_count_state_rows(
        n_events: int, ts: int, withdrawn_expr: str
    ) -> int:
        id_exprs = (
            f"id + {ts * 10_000} AS event_id",
            "id AS user_id",
            "id % 2 AS movie_id",
        )
        value_exprs = (
            f"{ts}D AS rating",
            f"{ts}L AS ts",
            f"{withdrawn_expr} AS withdrawn",
            "localtimestamp() AS received_at",
        )
        spark.range(n_events).selectExpr(*id_exprs, *value_exprs).write.parquet(
            folder, mode="append"
        )
        query = statistics.average_current_ratings(
            stream_folder(spark, folder, "rating_feed"), output
        )
        query.awaitTermination()
        return max(
            state.numRowsTotal
            for progress in query.recentProgress
            for state in progress.stateOperators
        )

    assert process_events_and_count_state_rows(4_000, 2, "false") <= 200
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert process_events_and_count_state_rows(2_000, 4, "id % 2 = 1") <= 200
    assert_rows(
        statistics.get_current_movie_means(TableStore(spark, output)),
        [(0, 2_000, 3.0), (1, 1_000, 2.0)],
    )


def test_request_predictions(awkward_folder, model_folder, interrupted):
    store = interrupted(
        lambda stream, output: scoring.score_request_stream(
            stream, model_folder, output
        ),
        "score_requests",
    )
    predictions = store.read("predictions").drop("baseline")
    assert_same_table(
        predictions, run_sql(live.STREAM_SCORE_REQUESTS_SQL, awkward_folder)
    )


def test_daily_errors(awkward_folder, model_folder, interrupted):
    store = interrupted(
        lambda feed, output: scoring.monitor_errors(feed, model_folder, output)
    )
    assert_same_table(
        scoring.read_daily_errors(store),
        run_sql(live.STREAM_DAILY_RMSE_SQL, awkward_folder),
    )


def test_refreshed_model_counts_and_means(
    spark, awkward_folder, model_folder, interrupted
):
    movies = read_table(spark, awkward_folder, "movies")
    store = interrupted(
        lambda feed, output: scoring.refresh_model(feed, movies, model_folder, output)
    )
    means_sql = build_entity_aggregates_sql(
        "(FROM train UNION ALL BY NAME FROM live)",
        "count(*) AS n_ratings, avg(rating) AS mean_rating",
    )
    expected = run_sql(f"WITH {TRAIN_CTE}, {LIVE_CTE} {means_sql}", awkward_folder)
    assert_same_table(
        scoring.read_refreshed_model(store).entities().drop("bias"), expected
    )


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    folder.mkdir()
    for part in range(2):
        (folder / f"{part}.dat").write_bytes(
            "".join(f"{line}\n" for line in EDGE_CASE_RATING_LINES[part::2]).encode()
        )
        for _ in range(2):
            ingest.load_rating_files(spark, str(folder), output).awaitTermination()
    expected_users = [(1,), (1,), (2,), (7,), (None,), (3,)]
    assert_rows(
        ingest.read_loaded_ratings(spark, output).select("user_id"), expected_users
    )
    expected_rejected = [
        (line.removesuffix("\r"),) for line in EDGE_CASE_RATING_LINES[6:]
    ]
    assert_rows(
        ingest.read_quarantined_lines(spark, output).select("line"), expected_rejected
    )


def test_existing_output_without_checkpoint_raises(spark, awkward_folder, tmp_path):
    with TableStore(spark, tmp_path).commit() as commit:
        commit.properties[runner.LAST_BATCH] = 0
    with pytest.raises(RuntimeError, match="no checkpoint"):
        statistics.count_daily_ratings(
            stream_table(spark, awkward_folder, "rating_feed"), str(tmp_path)
        )


def test_cli_runs_multiple_jobs_on_one_feed(
    spark, awkward_folder, model_folder, tmp_path
):
    input_args = [
        "--feed",
        f"{awkward_folder}/rating_feed.parquet",
        "--tables",
        awkward_folder,
        "--model",
        model_folder,
    ]
    cli.main(["follow", *input_args, "--output", str(tmp_path)])
    top_store = TableStore(spark, tmp_path / "top")
    errors_store = TableStore(spark, tmp_path / "errors")
    assert_same_table(
        top_store.read("top_movies"),
        run_sql(live.STREAM_TOP_MOVIES_SQL, awkward_folder),
    )
    assert_same_table(
        scoring.read_daily_errors(errors_store),
        run_sql(live.STREAM_DAILY_RMSE_SQL, awkward_folder),
    )


def test_late_events_are_kept_and_deduplicated(spark, awkward_folder, tmp_path):
    old_event = (1, 1, 1, 4.0, 1, False, NEW_YEAR)
    new_event = (2, 1, 1, 4.0, 2, False, NEW_YEAR + timedelta(3_000))
    movies = read_table(spark, awkward_folder, "movies")
    output = str(tmp_path / "out")
    for events in ([new_event], [old_event, new_event, old_event]):
        write_micro_batch(tmp_path / "in", "rating_feed", events)
        ingest.enrich_feed(
            stream_folder(spark, str(tmp_path / "in"), "rating_feed"), movies, output
        ).awaitTermination()
    assert_rows(
        TableStore(spark, output).read("ratings").select("event_id"), [(1,), (2,)]
    )


def test_hot_event_is_deduplicated_before_shuffle(spark, tmp_path):
    write_micro_batch(
        tmp_path / "in",
        "rating_feed",
        [(1, 1, 1, 4.0, 1_735_700_000, False, NEW_YEAR)] * 50_000,
    )
    feed = stream_folder(spark, str(tmp_path / "in"), "rating_feed")
    (
        query := statistics.count_daily_ratings(feed, str(tmp_path / "out"))
    ).awaitTermination()
    (dedup_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_rows(
        statistics.read_daily_distribution(TableStore(spark, tmp_path / "out")).select(
            "n_ratings"
        ),
        [(1,)],
    )


def test_high_cardinality_batch_does_not_read_or_rewrite_history(
    spark, awkward_folder, tmp_path
):
    movies = read_table(spark, awkward_folder, "movies")
    output = tmp_path / "out"
    for event_ids, history_tables in (
        (range(40_000), ()),
        (range(40_000, 50_000), ["group_totals"]),
    ):
        write_micro_batch(
            tmp_path / "in",
            "rating_feed",
            [(i, i % 40_000, 1, 4.0, 1, False, NEW_YEAR) for i in event_ids],
        )
        feed = stream_folder(spark, str(tmp_path / "in"), "rating_feed")
        with unreadable(output, *history_tables):
            statistics.maintain_group_means(
                feed, movies, str(output)
            ).awaitTermination()
    user_totals = (
        TableStore(spark, output).read("group_totals").where("entity = 'user'")
    )
    assert_rows(
        user_totals.groupBy("batch", "n_ratings").count(),
        [(0, 1, 40_000), (1, 2, 10_000)],
    )


def test_incremental_refresh_approximates_full_refit(spark, small_folder, tmp_path):
    model_folder = fit_and_save_default_model(spark, small_folder)
    events = [
        tuple(row.values())
        for row in pq.read_table(f"{small_folder}/rating_feed.parquet").to_pylist()
    ]
    movies = read_table(spark, small_folder, "movies")
    output = tmp_path / "out"
    for part, history_tables in enumerate([(), ("fitted", "added")]):
        write_micro_batch(tmp_path / "in", "rating_feed", events[part::2] + events[:20])
        feed = stream_folder(spark, str(tmp_path / "in"), "rating_feed")
        with unreadable(output, *history_tables):
            scoring.refresh_model(
                feed, movies, model_folder, str(output)
            ).awaitTermination()
    model = scoring.read_refreshed_model(TableStore(spark, output))

    history = brute_force.read_ratings_with_genres(small_folder)
    new_ratings = (
        brute_force.read_ratings_with_genres(small_folder, "rating_feed")
        .drop_duplicates("event_id")
        .query("not withdrawn")
    )
    all_ratings = pd.concat([history, new_ratings], ignore_index=True)
    user_stats = all_ratings.groupby("user_id").rating.agg(["size", "mean"])
    assert len(user_stats) > history.user_id.nunique()
    assert_rows(model.users.drop("user_bias"), user_stats.itertuples())

    scored = (
        model.score(read_probe_ratings(spark, small_folder))
        .toPandas()
        .fillna({"genres": brute_force.NO_GENRES})
    )
    refit_preds, stale_preds = (
        brute_force.predict(train, scored) for train in (all_ratings, history)
    )
    assert brute_force.rms(scored.prediction - refit_preds) < 0.25 * brute_force.rms(
        (stale_preds - refit_preds).dropna()
    )
    assert np.isclose(
        brute_force.rms(scored.error),
        brute_force.rms(scored.rating - refit_preds),
        rtol=0.005,
    )
