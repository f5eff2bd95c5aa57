"""Test the accuracy and output completeness of forest-based queries on the plant tables."""

import numpy as np
import pytest
from shadowsift.queries import streams
from shadowsift.sources.plant_tables import PREDICTORS


def relative_rmse(predictions):
    return (
        np.sqrt(np.mean((predictions.label - predictions.prediction) ** 2))
        / predictions.label.std()
    )


def test_stream_scores_all_eligible_observations_accurately(
    spark, plant_folder, observations
):
    predictions = streams.stream_score_observations(spark, plant_folder).toPandas()
    is_eligible = (observations.ts >= "2025-03-01") & np.isfinite(
        observations[PREDICTORS]
    ).all(axis=1)
    assert sorted(predictions.obs_id) == sorted(observations.index[is_eligible])
    assert relative_rmse(predictions[np.isfinite(predictions.label)]) < 0.9


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_score_observations,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
