"""Test that hyperparameter search is reproducible, validates only on later weeks and selects the best candidate."""

import json

import pytest

from tests import brute_force
from tests.brute_force import msle, saved_rows, split_last_year
from weekcast.queries import models


def test_search_report_matches_trials_and_holdout_metrics(spark, awkward_data):
    train, test = split_last_year(saved_rows(awkward_data))
    trials = (
        models.model_competition(spark, awkward_data).toPandas().sort_values("fold_no")
    )
    report = models.search_and_report(spark, awkward_data).orderBy("place").collect()
    mean_msle = trials.groupby(["model_family", "candidate_no"]).msle.mean()
    best_candidates = sorted(mean_msle.groupby(level=0).idxmin(), key=mean_msle.get)
    assert [(row.model_family, row.candidate_no) for row in report] == best_candidates
    for row in report:
        candidate_trials = trials[
            (trials.model_family == row.model_family)
            & (trials.candidate_no == row.candidate_no)
        ]
        assert (row.params, row.n_test) == (candidate_trials.params.iloc[0], len(test))
        assert row.fold_errors == pytest.approx(list(candidate_trials.msle))
        assert row.linear_msle == pytest.approx(
            msle(test.order_demand, brute_force.linear_predictions(train, test))
        )
        if row.model_family == "naive":
            predictions = (
                brute_force.log_posteriors(train, test, **json.loads(row.params))
                .idxmax(axis=1)
                .clip(lower=0)
            )
            assert row.test_msle == pytest.approx(msle(test.order_demand, predictions))
            assert row.test_bias == pytest.approx(
                predictions.mean() - test.order_demand.clip(lower=0).mean()
            )
