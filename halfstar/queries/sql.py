"""DuckDB SQL fragments shared by the queries' reference SQL statements."""

IS_ON_SCALE = "coalesce(rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), false)"
IS_VALID = f"(user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_ON_SCALE})"
IS_PLAUSIBLE_TIME = "coalesce(ts BETWEEN 1 AND 4102444799, false)"
RATING_DATE = (
    f"CASE WHEN {IS_PLAUSIBLE_TIME} THEN DATE '1970-01-01' + (ts // 86400)::INT END"
)

JOINED_CTE = "joined AS (SELECT * FROM ratings LEFT JOIN movies USING (movie_id))"
TRAIN_CTE = f"train AS (SELECT * FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID})"
PROBE_CTE = f"probe AS (SELECT * FROM probe_ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID})"
LIVE_CTE = f"""live AS (
    SELECT DISTINCT * FROM rating_feed LEFT JOIN movies USING (movie_id) WHERE NOT withdrawn AND {IS_VALID}
)"""

# Model number, blend weights (genres, movie, user) and the default regularization penalty, used when not tuning.
MODELS = """(
    SELECT model, w_genres::DOUBLE AS w_genres, w_movie::DOUBLE AS w_movie, w_user::DOUBLE AS w_user, lam::DOUBLE AS lam
    FROM (VALUES (1, 0.33, 0.33, 0.33, 6.5), (2, 0.25, 0.35, 0.40, 6.75),
                 (3, 0.20, 0.35, 0.45, 6.75), (4, 0.20, 0.30, 0.50, 6.25)) t(model, w_genres, w_movie, w_user, lam)
)"""
FIRST_MODEL = f"(SELECT * FROM {MODELS} WHERE model = 1)"
MODELS_BY_PENALTY = (
    f"(SELECT m.* REPLACE (step / 4 AS lam) FROM {MODELS} m, range(41) t(step))"
)
FIRST_MODEL_BY_PENALTY = f"(SELECT * FROM {MODELS_BY_PENALTY} WHERE model = 1)"


def build_fit_ctes(source: str, fit_keys: str = "model, lam") -> str:
    """Build CTEs ``by_movie``, ``by_user`` and ``by_genres``, fitting the blend to ``source`` per ``fit_keys``."""

    def regularized_mean_sql(residual: str, key: str) -> str:
        window = f"OVER (PARTITION BY {fit_keys}, {key})"
        return f"sum({residual}) {window} / (count(*) {window} + lam)"

    def build_effect_cte(effect: str, key: str) -> str:
        return f"""by_{effect} AS (
            SELECT {fit_keys}, {key}, count(*) AS n_{effect}, min({effect}_mean) AS {effect}_mean,
                   min({effect}_bias) AS {effect}_bias
            FROM with_genres_bias GROUP BY ALL
        )"""

    return f"""with_means AS (
        SELECT * EXCLUDE (title, ts),
               avg(rating) OVER (PARTITION BY {fit_keys}, genres) AS genres_mean,
               avg(rating) OVER (PARTITION BY {fit_keys}, movie_id) AS movie_mean,
               avg(rating) OVER (PARTITION BY {fit_keys}, user_id) AS user_mean,
               rating - (w_genres * genres_mean + w_movie * movie_mean + w_user * user_mean) AS excess
        FROM {source}
    ), with_movie_bias AS (
        SELECT *, {regularized_mean_sql("excess", "movie_id")} AS movie_bias FROM with_means
    ), with_user_bias AS (
        SELECT *, {regularized_mean_sql("excess - movie_bias", "user_id")} AS user_bias FROM with_movie_bias
    ), with_genres_bias AS MATERIALIZED (
        SELECT *, {regularized_mean_sql("excess - movie_bias - user_bias", "genres")} AS genres_bias FROM with_user_bias
    ), {build_effect_cte("movie", "movie_id")}, {build_effect_cte("user", "user_id")}, {build_effect_cte("genres", "genres")}"""


def build_scored_cte(
    source: str, fit_keys: str = "model, lam", name: str = "scored"
) -> str:
    """Build a CTE adding the model columns, ``baseline`` and ``prediction`` to ``source`` (null for unseen ids)."""
    join_condition = " AND ".join(
        f"k.{column} = g.{column}" for column in fit_keys.split(", ")
    )
    return f"""{name} AS (
        SELECT k.*, n_genres, genres_mean, genres_bias,
               w_genres * genres_mean + w_movie * movie_mean + w_user * user_mean AS baseline,
               baseline + movie_bias + user_bias + genres_bias AS prediction
        FROM (
            SELECT * FROM (SELECT * FROM {source})
            LEFT JOIN by_movie USING ({fit_keys}, movie_id) LEFT JOIN by_user USING ({fit_keys}, user_id)
        ) k LEFT JOIN by_genres g ON {join_condition} AND k.genres IS NOT DISTINCT FROM g.genres
    )"""


def build_entity_aggregates_sql(source: str, agg_exprs: str) -> str:
    """Build a query that computes ``agg_exprs`` per user, per movie and per genres string in ``source``."""
    return f"""
        SELECT 'user' AS entity, user_id AS entity_id, NULL::VARCHAR AS genres, {agg_exprs} FROM {source} GROUP BY user_id
        UNION ALL SELECT 'movie', movie_id, NULL, {agg_exprs} FROM {source} GROUP BY movie_id
        UNION ALL SELECT 'genres', NULL, genres, {agg_exprs} FROM {source} GROUP BY genres"""


def build_probe_errors_ctes(param_grid: str) -> str:
    """Build CTEs ending in ``tested``: scorable holdout ratings with their ``error`` for each ``param_grid`` row."""
    return f"""{TRAIN_CTE}, {PROBE_CTE}, {build_fit_ctes(f"train, {param_grid}")}, {build_scored_cte(f"probe, {param_grid}")},
    tested AS (SELECT *, rating - prediction AS error FROM scored WHERE prediction IS NOT NULL)"""


DEFAULT_FIT_CTES = f"{TRAIN_CTE}, {build_fit_ctes(f'train, {FIRST_MODEL}')}"
DEFAULT_ERRORS_CTES = build_probe_errors_ctes(FIRST_MODEL)
SCORED_REQUESTS_CTE = build_scored_cte(
    f"score_requests LEFT JOIN movies USING (movie_id), {FIRST_MODEL}"
)
RMSE = "sqrt(avg((rating - prediction) ^ 2))"
