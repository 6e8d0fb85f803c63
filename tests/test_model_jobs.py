"""Test model-fitting jobs with default settings against NumPy reference implementations or held-out accuracy."""

import hashlib
import pickle
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from parcelshift import Estimation
from parcelshift.definitions import inline_dependencies
from parcelshift.plans import analysis
from parcelshift.plans.model_table import covariates
from tests.comparing import run_sql

COVARIATES = list(covariates(Estimation()))
KEY = ["period", "order_id"]


@pytest.fixture(scope="module")
def orders(medium_dir):
    query = inline_dependencies(
        """-- needs: model_table, stratum_crossfit_scores
        SELECT * FROM model_table JOIN stratum_crossfit_scores USING (period, order_id, treated) WHERE metric = 'cpp'"""
    )
    return run_sql(query, medium_dir).to_pandas().sort_values(KEY, ignore_index=True)


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(KEY, ignore_index=True)


def build_design_matrix(pdf, feature_cols):
    return np.column_stack([np.ones(len(pdf)), pdf[feature_cols].to_numpy(float)])


def predict_l1_logistic(train, test, feature_cols, penalty=1.0):
    """Predict probabilities from a logistic regression fit by reweighted Newton steps on a smoothed L1 penalty."""
    x = build_design_matrix(train, feature_cols)
    y = train.treated.to_numpy()
    weights = np.zeros(x.shape[1])
    magnitudes = np.ones(x.shape[1])
    for _ in range(150):
        p = 1 / (1 + np.exp(-x @ weights))
        ridge = np.r_[0, penalty / magnitudes[1:]]
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights
        )
        magnitudes = np.abs(weights) + 1e-7
    return 1 / (1 + np.exp(-build_design_matrix(test, feature_cols) @ weights))


def predict_ridge(train, test, feature_cols, label_col):
    x = build_design_matrix(train, feature_cols)
    return build_design_matrix(test, feature_cols) @ np.linalg.solve(
        x.T @ x + np.diag([0] + [1] * len(feature_cols)), x.T @ train[label_col]
    )


def test_mllib_trainer_uses_configured_hyperparameters(spark):
    estimation = Estimation(trainer="mllib")
    regressor = analysis.build_outcome_learner(estimation)
    classifier = analysis.build_propensity_learner(estimation)
    assert (
        regressor.estimator.getMaxIter(),
        regressor.estimator.getMaxDepth(),
        regressor.is_classifier,
    ) == (
        200,
        4,
        False,
    )
    assert (classifier.estimator.getMaxIter(), classifier.is_classifier) == (100, True)


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the serialized size of each result collected to the driver during passes over the training blocks."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def with_few_trees(study):
    return replace(
        study, estimation=replace(study.estimation, outcome_trees=3, propensity_trees=3)
    )
