"""Hyperparameters of the blend model and their standard values."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from halfstar.functions.stats import sql_double


def validate_penalty(penalty: float) -> float:
    """Return the penalty as a float, raising ``ValueError`` unless it is finite and non-negative."""
    if not 0 <= penalty < math.inf:
        raise ValueError(f"a penalty must be finite and not negative, not {penalty}")
    return float(penalty)


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the genres, movie and user means in the baseline. They are used as given, not normalized."""

    genres: float
    movie: float
    user: float

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"weights must be finite, not {self}")

    def movie_part(self) -> str:
        """Build SQL for the movie term of the baseline, from ``genres_mean`` and ``movie_mean``."""
        return f"({sql_double(self.genres)} * genres_mean + {sql_double(self.movie)} * movie_mean)"

    def baseline(self, user_mean: str = "user_mean") -> str:
        """Build SQL for the full baseline."""
        return f"({self.movie_part()} + {sql_double(self.user)} * {user_mean})"


# The four standard weight sets, keyed by model number.
WEIGHT_SETS = {
    1: BlendWeights(0.33, 0.33, 0.33),
    2: BlendWeights(0.25, 0.35, 0.40),
    3: BlendWeights(0.20, 0.35, 0.45),
    4: BlendWeights(0.20, 0.30, 0.50),
}
# Default regularization penalty for each standard model, used when it is not tuned.
STANDARD_PENALTIES = {1: 6.5, 2: 6.75, 3: 6.75, 4: 6.25}
# Candidate penalties for the grid search: 0 to 10 in steps of 0.25.
PENALTY_GRID = tuple(step / 4 for step in range(41))

EQUAL_WEIGHTS = WEIGHT_SETS[1]
DEFAULT_PENALTY = STANDARD_PENALTIES[1]


@dataclass(frozen=True)
class ModelConfig:
    """The weights and regularization penalty that define a blend model."""

    weights: BlendWeights = EQUAL_WEIGHTS
    penalty: float = DEFAULT_PENALTY

    def __post_init__(self) -> None:
        validate_penalty(self.penalty)


STANDARD_MODEL_CONFIGS = {
    model: ModelConfig(weights, STANDARD_PENALTIES[model])
    for model, weights in WEIGHT_SETS.items()
}
DEFAULT_MODEL_CONFIG = STANDARD_MODEL_CONFIGS[1]
