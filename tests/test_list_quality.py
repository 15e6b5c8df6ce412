"""Test that ranking metrics are computed without broadcasting the recommendation lists."""

from __future__ import annotations

from halfstar.models.list_quality import compute_ranking_metrics
from halfstar.operators.joins import fits_broadcast
from halfstar.sources.scratch import materialize
from tests.compare import assert_rows


def test_highly_compressible_recommendations_are_not_broadcast(spark, capsys):
    columns = (
        "id div 10 AS user_id",
        "id % 10 AS movie_id",
        "int(id % 10 + 1) AS place",
    )
    recommendations = materialize(spark.range(200_000).selectExpr(*columns))
    likes = materialize(
        spark.range(20_000).selectExpr(
            "id AS user_id", "if(id % 2 = 0, 2L, 99L) AS movie_id"
        )
    )
    assert fits_broadcast(recommendations)
    metrics = compute_ranking_metrics(recommendations, likes, 10)
    assert_rows(metrics, [(20_000, 10, 0.05, 0.5, 0.25)])
    metrics.explain()
    assert "Broadcast" not in capsys.readouterr().out
