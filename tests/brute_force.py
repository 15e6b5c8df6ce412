"""Naive single-process reference implementations of the library's computations."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from dataclasses import astuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS, RATING_SCALE
from halfstar.models.settings import EQUAL_WEIGHTS, WEIGHT_SETS, BlendWeights
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER

NO_GENRES = "<null>"


def read(folder: str, name: str) -> pd.DataFrame:
    """Read an input table, using nullable integer dtypes to avoid losing precision."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def filter_valid_ratings(df: pd.DataFrame) -> pd.DataFrame:
    """Return the rows with non-null user and movie IDs and a rating in ``RATING_SCALE``."""
    valid_df = df[df.rating.isin(RATING_SCALE)].dropna(subset=USER_MOVIE_KEY)
    return valid_df.astype(dict.fromkeys(USER_MOVIE_KEY, "int64")).reset_index(
        drop=True
    )


def read_ratings_with_genres(folder: str, name: str = "ratings") -> pd.DataFrame:
    """Read a table's valid ratings and join their genres."""
    movies = read(folder, "movies").astype({"movie_id": "int64"})
    return (
        filter_valid_ratings(read(folder, name))
        .merge(movies, how="left", on="movie_id")
        .fillna({"genres": NO_GENRES})
    )


def filter_scorable_rows(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    """Return the test rows whose user and movie both appear in the training set."""
    return test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]


def predict(
    train: pd.DataFrame,
    test: pd.DataFrame,
    weights: BlendWeights = EQUAL_WEIGHTS,
    penalties: Sequence[float] = (6.5,) * 3,
) -> pd.Series:
    """Return the blend model's prediction for each test row. ``penalties`` is ordered movie, user, genres."""
    fitted = predicted = 0.0
    for key, weight in (
        ("genres", weights.genres),
        ("movie_id", weights.movie),
        ("user_id", weights.user),
    ):
        means = train.groupby(key).rating.mean()
        fitted = fitted + weight * train[key].map(means)
        predicted = predicted + weight * test[key].map(means)
    for key, penalty in zip(("movie_id", "user_id", "genres"), penalties, strict=True):
        residuals = (train.rating - fitted).groupby(train[key])
        biases = residuals.sum() / (residuals.size() + penalty)
        fitted = fitted + train[key].map(biases)
        predicted = predicted + test[key].map(biases)
    return predicted


def rms(errors: Iterable[float]) -> float:
    """Return the root mean square of the errors."""
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))


def errors(train: pd.DataFrame, test: pd.DataFrame, *hyperparams: object) -> np.ndarray:
    """Return the residuals (rating minus prediction) of the scorable test rows."""
    scorable_df = filter_scorable_rows(train, test)
    return (scorable_df.rating - predict(train, scorable_df, *hyperparams)).to_numpy()


def held_out(df: pd.DataFrame, tenths: int = 1, seed: int = 1) -> pd.Series:
    """Return the holdout mask for valid ratings, stratified by rating quartile and sampled in hash order."""

    def hash_row(user_id: int, movie_id: int, rating: float, ts: int | None) -> str:
        parts = [
            seed,
            user_id,
            movie_id,
            int(rating * 2),
            *([] if pd.isna(ts) else [int(ts)]),
        ]
        return hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()

    bin_edges = np.unique(np.quantile(df.rating, [0, 0.25, 0.5, 0.75, 1]))
    hashed_df = df.assign(
        stratum=np.maximum(np.searchsorted(bin_edges, df.rating), 1),
        digest=[hash_row(*row) for row in df[RATING_COLUMNS].itertuples(index=False)],
    )
    strata = hashed_df.sort_values(
        ["digest", *(["genres"] if "genres" in df else [])]
    ).groupby("stratum")
    return (
        strata.cumcount() * 10 < strata.rating.transform("size") * tenths
    ).sort_index()


def read_zip_member_lines(content: bytes, member: str) -> list[str] | None:
    """Return a zip member's lines, an empty list if it is missing, or ``None`` if the archive is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    lines = (
        re.split("\r?\n", archive.read(member).decode())
        if member in archive.namelist()
        else [""]
    )
    return lines if lines[-1] else lines[:-1]


def load_joined_ratings(archives: Iterable[bytes]) -> list[tuple]:
    """Parse ratings from the distinct zip archives and left join them to the movie catalog."""

    def read_lines(member: str) -> list[str]:
        return [
            line
            for content in unique_archives
            for line in read_zip_member_lines(content, member) or []
        ]

    unique_archives = set(archives)
    catalog = {}
    rows = []
    for line in read_lines(MOVIES_MEMBER):
        movie_id, title, genres = (line.split("::", 2) + ["", ""])[:3]
        if re.fullmatch(" *[0-9]{1,18} *", movie_id):
            catalog.setdefault(int(movie_id), []).append((title, genres))
    patterns = {int: "[0-9]{1,18}|NA|", float: r"-?[0-9]{1,18}(\.[0-9]+)?|NA|"}
    for line in read_lines(RATINGS_MEMBER):
        fields = list(
            zip(
                (field.strip(" ") for field in line.split("::")),
                (int, int, float, int, None),
            )
        )
        if len(fields) == 4 and all(
            re.fullmatch(patterns[field_type], text) for text, field_type in fields
        ):
            values = [
                None if text in ("", "NA") else field_type(text)
                for text, field_type in fields
            ]
            rows += [
                (*values, *movie) for movie in catalog.get(values[1], [(None, None)])
            ]
    return rows


def run_study(archives: Iterable[bytes], penalties: Sequence[float]) -> list[tuple]:
    """Run the study end to end on the zip archives and return the rows of its results table."""
    joined_df = pd.DataFrame(
        load_joined_ratings(archives),
        columns=[*RATING_COLUMNS, "title", "genres"],
        dtype=object,
    )
    valid_df = filter_valid_ratings(joined_df.astype({"rating": float})).fillna(
        {"genres": NO_GENRES}
    )
    if valid_df.empty:
        return [
            (model, *astuple(weights), None, None, False, 0, 0)
            for model, weights in WEIGHT_SETS.items()
        ]
    is_holdout = held_out(valid_df)
    validation = filter_scorable_rows(valid_df[~is_holdout], valid_df[is_holdout])
    train = valid_df.drop(validation.index)
    best_by_model = {
        model: min(
            (rms(errors(train, validation, weights, [penalty] * 3)), penalty)
            for penalty in penalties
        )
        for model, weights in WEIGHT_SETS.items()
    }
    return [
        (
            model,
            *astuple(WEIGHT_SETS[model]),
            penalty,
            rmse,
            model == min(best_by_model, key=best_by_model.get),
            len(train),
            len(validation),
        )
        for model, (rmse, penalty) in best_by_model.items()
    ]
