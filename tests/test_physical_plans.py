"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from gainwood.plans import (
    preparation,
    screening,
    statistics,
    training,
    traits,
    validation,
)


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(job) -> str:
        job(spark, data_dirs["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        preparation.featurize_reviews,
        preparation.train_test_split,
        training.id3_predict,
        traits.score_traits,
    ],
)
def test_featurization_and_scoring_use_no_shuffles_or_python_udfs(plan_of, job):
    assert set(parse_plan_operators(plan_of(job))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize(
    "job",
    [
        statistics.information_gain,
        statistics.best_split,
        statistics.node_decision,
        screening.body_bounds_search,
        screening.label_cutoff_sweep,
        screening.feature_drift_by_month,
        screening.history_attribute_gain,
        training.helpfulness_random_holdout,
        validation.cross_validation,
        validation.threshold_sweep,
        validation.learning_curve,
        validation.attribute_ablation,
        validation.yearly_backtest,
        validation.roc_curve,
        traits.trait_pair_gain,
    ],
)
def test_statistics_and_experiments_scan_once_without_joins_or_python(plan_of, job):
    operators = parse_plan_operators(plan_of(job))
    assert operators.count("Scan") == 1
    assert not [
        name for name in operators if re.search("Join|Cartesian|Python|Arrow", name)
    ]


def test_review_history_shuffles_reviews_and_daily_counts_once_each(plan_of):
    leading_keys = re.findall(
        r"Arguments: hashpartitioning\((\w+)", plan_of(screening.history_attribute_gain)
    )
    assert [key for key in leading_keys if key != "attribute"] == [
        "review_date",
        "owner",
    ]


def test_label_only_job_prunes_text_columns(plan_of):
    assert (
        "ReadSchema: struct<product_id:bigint,helpful_votes:string,total_votes:string>"
        in plan_of(statistics.entropy_by_product)
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(review_date)]" in plan_of(
        validation.yearly_backtest
    )


def test_top_reviews_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(training.top_reviews_per_product)
    )
