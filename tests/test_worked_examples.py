"""Test jobs on small synthetic review datasets against hand-calculated expected results."""

import hashlib
import math
from collections.abc import Iterator
from datetime import date, datetime
from itertools import count

import pytest

from gainwood.plans import scoring, screening, statistics, traits, validation
from gainwood.sources.tables import TRAITS
from tests import made_up_tables
from tests.compare import assert_rows

# Entropy, in bits, of a 25%/75% class distribution.
ENTROPY_ONE_QUARTER = 2 - 0.75 * math.log2(3)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, made_up_tables.write(tmp_path, tables))


def generate_split_ids(training: bool) -> Iterator[int]:
    return (
        n
        for n in count()
        if (int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) < 0.7 * 2**32)
        == training
    )


def reviews(helpful: int, unhelpful: int, **overrides) -> list[dict]:
    review = {
        "review_id": next(generate_split_ids(training=True)),
        "exported_at": datetime(2020, 1, 1),
        "total_votes": "1",
    } | overrides
    return [review | {"helpful_votes": "1"}] * helpful + [
        review | {"helpful_votes": "0"}
    ] * unhelpful


def node(
    node_id: int,
    parent_id: int | None,
    branch_value: str | None,
    kind: str,
    label: str | None,
    **tree_key,
) -> dict:
    base_fields = {
        "node_id": node_id,
        "parent_id": parent_id,
        "branch_value": branch_value,
        "kind": kind,
    }
    return (
        base_fields
        | {"split_attribute" if kind == "split" else "prediction": label}
        | tree_key
    )


def test_best_split_breaks_gain_ties_by_attribute_order(run):
    rows = [
        *reviews(2, 0, product_category="tied", vine="Y", star_rating="1"),
        *reviews(0, 2, product_category="tied"),
        *reviews(1, 0, product_category="stars", star_rating="1"),
        *reviews(0, 3, product_category="stars"),
        *reviews(3, 0, vine="Y"),
    ]
    assert_rows(
        run(statistics.best_split, reviews=rows).drop("review_year"),
        [
            ("tied", 4, "vine", 1.0),
            ("stars", 4, "star_bucket", ENTROPY_ONE_QUARTER),
            (None, 3, "verified_purchase", 0.0),
        ],
    )


def test_majority_class_resolves_ties_as_helpful(run):
    rows = [
        *reviews(2, 2, customer_id=1),
        *reviews(1, 2, customer_id=2),
        *reviews(0, 1),
    ]
    assert_rows(
        run(statistics.majority_class, reviews=rows),
        [(1, 4, True, 2), (2, 3, False, 2), (None, 1, False, 1)],
    )


def test_node_with_exactly_ten_thousand_rows_is_leaf(run):
    nodes_df = run(
        statistics.node_decision,
        reviews=reviews(5000, 5000, vine="Y") + reviews(1, 10000),
    )
    vine_nodes_df = nodes_df.filter(
        "verified_purchase = '*' AND body_bucket = '*' AND star_bucket = '*'"
    )
    assert_rows(
        vine_nodes_df.select("vine", "n_rows", "n_helpful", "kind", "prediction"),
        [
            ("*", 20001, 5001, "split", None),
            ("true", 10000, 5000, "leaf", True),
            ("false", 10001, 1, "split", None),
        ],
    )


def test_roc_auc_counts_tied_pairs_as_half(run):
    holdout_id = next(generate_split_ids(training=False))
    rows = reviews(6000, 2000, vine="Y") + reviews(1000, 3000)
    rows += reviews(3, 1, vine="Y", review_id=holdout_id) + reviews(
        1, 2, review_id=holdout_id
    )
    # Of the 4 * 3 positive-negative pairs, 3 * 2 are ranked correctly and 3 * 1 + 1 * 2 are tied.
    auc = (6 + 5 / 2) / 12
    assert_rows(
        run(validation.roc_curve, reviews=rows),
        [(1, 0.75, 3, 1, auc), (2, 0.25, 4, 3, auc)],
    )


def test_feature_drift_limits_lookback_to_twelve_months(run):
    rows = [
        *reviews(1, 1, review_date=date(2020, 1, 31), vine="Y"),
        *reviews(1, 0, review_date=date(2021, 1, 1), vine="Y"),
        *reviews(0, 3, review_date=date(2021, 1, 9)),
        *reviews(1, 0, review_date=date(2022, 2, 1)),
        *reviews(5, 0),
    ]
    assert_rows(
        run(screening.feature_drift_by_month, reviews=rows)
        .filter("attribute = 'vine'")
        .drop("attribute"),
        [
            (date(2020, 1, 1), 2, 0.0, None),
            (date(2021, 1, 1), 4, ENTROPY_ONE_QUARTER, 0.75),
            (date(2022, 2, 1), 1, 0.0, None),
        ],
    )


def test_history_excludes_same_day_reviews(run):
    rows = [
        *reviews(2, 0, review_id=1, customer_id=7, review_date=date(2020, 1, 1)),
        *reviews(0, 1, review_id=2, customer_id=7, review_date=date(2020, 1, 2)),
        *reviews(0, 1, review_id=3, customer_id=7, review_date=date(2020, 1, 3)),
        *reviews(0, 1, review_id=4, customer_id=7, review_date=date(2020, 1, 3)),
    ]
    author_rows = [
        ("author_record", *counts, ENTROPY_ONE_QUARTER)
        for counts in (("none", 1, 1), ("good", 1, 0), ("poor", 2, 0))
    ]
    position_rows = [("product_position", "unknown", 4, 1, 0.0)]
    assert_rows(
        run(screening.history_attribute_gain, reviews=rows), author_rows + position_rows
    )


def test_history_aggregates_high_volume_day_excluding_duplicates_and_null_dates(run):
    day_one, day_two = (
        {"customer_id": 7, "review_date": date(2020, 1, day)} for day in (1, 2)
    )
    rows = [
        *(
            row
            for n in range(101)
            for row in reviews(1, 0, review_id=n, product_id=7, **day_one)
        ),
        *(
            row
            for n in range(101, 201)
            for row in reviews(0, 3, review_id=n, product_id=n, **day_one)
        ),
        *reviews(0, 1, review_id=300, customer_id=7, product_id=7, review_date=None),
        # Rows with the same or a null review_id are duplicates only if their other values also match.
        *reviews(2, 2, review_id=None, product_id=7, **day_two),
        *reviews(1, 0, review_id=1, review_date=date(2020, 1, 2)),
    ]
    author_rows = [
        ("author_record", *counts)
        for counts in (("none", 201, 101), ("good", 2, 1), ("unknown", 1, 1))
    ]
    position_rows = [
        ("product_position", *counts)
        for counts in (("first", 201, 101), ("late", 2, 1), ("unknown", 1, 1))
    ]
    assert_rows(
        run(screening.history_attribute_gain, reviews=rows).drop("gain"),
        author_rows + position_rows,
    )


def test_backtest_excludes_late_arriving_reviews_from_training(run):
    rows = [
        *reviews(
            2,
            1,
            review_date=date(2020, 6, 1),
            exported_at=datetime(2020, 12, 31, 23, 59, 59),
        ),
        *reviews(0, 5, review_date=date(2020, 6, 1), exported_at=datetime(2021, 1, 1)),
        *reviews(1, 3, review_date=date(2021, 6, 1), exported_at=datetime(2021, 6, 2)),
    ]
    backtest_df = run(validation.yearly_backtest, reviews=rows)
    assert_rows(
        backtest_df, [(2020, 0, 8, None, 1, 0, 0.0), (2021, 3, 4, None, 1, 1, 25.0)]
    )


def test_model_is_active_at_and_after_release_timestamp(run):
    noon = datetime(2024, 1, 2, 12)
    next_week = datetime(2024, 1, 9)
    releases = {"a": noon, "b": noon, "c": next_week, "never": None}
    submission_times = [
        datetime(2024, 1, 2, 11, 59, 59),
        noon,
        datetime(2024, 1, 8),
        datetime(2025, 1, 1),
    ]
    scored_df = run(
        scoring.score_as_released,
        new_reviews=[
            {"review_id": n, "submitted_at": ts}
            for n, ts in enumerate(submission_times)
        ],
        tree_releases=[
            dict(model_name=name, target_name="helpful", released_at=ts)
            for name, ts in releases.items()
        ],
        saved_trees=[
            node(n, None, None, "leaf", str(name == "b"), model_name=name)
            for n, name in enumerate(releases)
        ],
    )
    assert_rows(
        scored_df,
        [
            (0, None, None, None),
            (1, "b", 1, True),
            (2, "b", 1, True),
            (3, "c", 2, False),
        ],
    )


def test_product_tree_never_falls_back_to_shared_tree(run):
    scored_df = run(
        scoring.score_with_product_trees,
        reviews=[
            *reviews(2, 0, review_id=1, product_id=5, vine="Y"),
            *reviews(0, 1, review_id=2, product_id=5),
            *reviews(0, 1, review_id=3, product_id=6),
            *reviews(1, 0, review_id=4),
        ],
        product_trees=[
            node(1, None, None, "split", "vine", product_id=5),
            node(2, 1, "true", "leaf", "true", product_id=5),
        ],
        saved_trees=[node(1, None, None, "leaf", "false", model_name="helpful_v6")],
    )
    product_tree_rows = [(1, 5, True, 2, True, True), (2, 5, True, 1, None, False)]
    assert_rows(
        scored_df,
        [
            *product_tree_rows,
            (3, 6, False, 1, False, True),
            (4, None, False, 1, False, False),
        ],
    )


def test_tree_rules_and_prediction_explanations(run):
    tree = [
        node(1, None, None, "split", "photos"),
        node(2, 1, "many", "leaf", "feature"),
        node(3, 1, "none", "split", "device"),
        node(4, 3, "phone", "leaf", "keep"),
        node(5, 3, "desk", "leaf", "keep"),
    ]
    columns = ("photos", "device", "verdict")
    rows = [
        ("many", None, "feature"),
        ("many", None, "keep"),
        ("none", "phone", "keep"),
        ("none", "tv", "edit"),
    ]
    rows += [(None, None, "edit"), ("none", "desk", None)]
    tables = {
        "saved_trees": [tree_node | {"model_name": "verdict_v1"} for tree_node in tree],
        "review_traits": [
            dict(zip(columns, row), review_id=n) for n, row in enumerate(rows)
        ],
    }
    assert_rows(
        run(traits.tree_rules, **tables),
        [
            (2, "feature", "photos=many", 1, 2, 1, 0.5, 2.5),
            (4, "keep", "photos=none AND device=phone", 2, 1, 1, 1.0, 2.5),
        ],
    )
    # Of the five labeled rows, one has verdict "feature" and two have "keep". No labeled row reaches node 5.
    assert_rows(
        run(traits.explain_predictions, **tables),
        [
            *((n, 1, "photos", "many", "feature", 0.5, 0.3) for n in (0, 1)),
            *((n, 1, "photos", "none", "keep", 0.5, 0.1) for n in (2, 5)),
            (2, 2, "device", "phone", "keep", 1.0, 0.5),
            (5, 2, "device", "desk", "keep", 0.5, 0.0),
        ],
    )


def test_naive_bayes_smoothing_uses_declared_domain_size(run):
    domains = dict.fromkeys(TRAITS, ["x"]) | {
        "photos": ["x", "y", "z"],
        "verdict": ["keep", "edit", "unseen"],
    }
    training = zip(generate_split_ids(training=True), "xxy", ["keep", "keep", "edit"])
    holdout = list(zip(generate_split_ids(training=False), "xyz", ["keep"] * 3))
    scored_df = run(
        traits.naive_bayes_baseline,
        trait_domains=[
            {"attribute": name, "value": value, "ordinal": ordinal}
            for name, values in domains.items()
            for ordinal, value in enumerate(values)
        ],
        review_traits=[
            dict.fromkeys(TRAITS, "x")
            | {"review_id": review_id, "photos": photos, "verdict": verdict}
            for review_id, photos, verdict in (*training, *holdout)
        ],
    )
    # Unnormalized posteriors for "keep" and "edit": 2 * 3/5 and 1/4 for x, 2 * 1/5 and 2/4 for y, 2 * 1/5 and 1/4 for z.
    expected = [("keep", 24 / 29), ("edit", 5 / 9), ("keep", 8 / 13)]
    assert_rows(
        scored_df,
        [(row[0], "keep", *prediction) for row, prediction in zip(holdout, expected)],
    )
