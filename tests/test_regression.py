"""Test the regression models: elastic net optimality and random forest holdout predictions."""

from itertools import product

import numpy as np
import pytest
from searchrank.plans import regression, sampling
from searchrank.plans.features_sql import SCORING_TABLE, TRAINING_TABLE
from searchrank.schema import FEATURE_COLUMNS
from tests.support import assert_same_rows, run_sql_to_pandas


def build_design_matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURE_COLUMNS)].fillna(0).to_numpy(float)


def r2(labels, predictions) -> float:
    return (
        1 - ((labels - predictions) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def split_table(spark, folder):
    split_pdf = (
        sampling.random_row_split(spark, folder).select("row_id", "side").toPandas()
    )
    return (
        run_sql_to_pandas(folder, TRAINING_TABLE)
        .merge(split_pdf)
        .sort_values("row_id", ignore_index=True)
    )


def test_random_forest_predicts_holdout_rows(spark, folder):
    result_df = regression.random_forest_holdout(spark, folder)
    split_df = sampling.random_row_split(spark, folder).select("row_id", "side")
    assert_same_rows(result_df.select("row_id", "side"), split_df)
    result_pdf = result_df.toPandas()
    test_pdf = result_pdf[result_pdf.side == "test"]
    assert result_pdf.prediction.between(0, 5).all()
    np.testing.assert_allclose(
        result_pdf.test_r2, r2(test_pdf.score, test_pdf.prediction)
    )
    assert test_pdf.score.corr(test_pdf.prediction) > (
        0.2 if len(test_pdf) >= 5000 else 0
    )
