"""Check that sampling, resampling and sketch-based jobs match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gainwood.operators.deep_trees import grow_deep_trees
from gainwood.operators.domains import clean_rows, encode_rows
from gainwood.operators.evaluation import accuracy
from gainwood.operators.features import HELPFULNESS
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split
from gainwood.operators.training import relative_threshold
from gainwood.plans import (
    estimates,
    preparation_sql,
    statistics_sql,
    training,
    training_sql,
    traits,
    validation,
)
from gainwood.plans.common import verdict_task
from gainwood.plans.common_sql import DRAW, default_tree_ctes, features
from gainwood.sources.tables import TRAITS, read_table, table_path
from gainwood.sources.versioned import VersionedTable
from tests import brute_force
from tests.compare import assert_rows, run_duckdb_query


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def collect_clean_traits(spark, data_dir: str) -> list[dict]:
    task = verdict_task(spark, data_dir)
    result = run_duckdb_query(
        f"SELECT *, {DRAW} < 0.7 AS is_train FROM review_traits", data_dir
    )
    rows = (dict(zip(result.columns, values)) for values in result.fetchall())
    return [row for row in rows if brute_force.is_clean(row, task)]


def test_random_holdout_matches_reference_tree_built_from_reported_counts(
    spark, data_dir
):
    result_df = training.helpfulness_random_holdout(spark, data_dir, threshold=200)
    rows = [row.asDict() for row in result_df.collect()]
    group_cols = [*HELPFULNESS.names, "helpful"]
    counts_sql = f"SELECT {', '.join(group_cols)}, count(*) FROM ({preparation_sql.FEATURIZE_REVIEWS}) GROUP BY ALL"
    assert_rows(
        result_df.selectExpr(*group_cols, "n_train + n_test"),
        run_duckdb_query(counts_sql, data_dir).fetchall(),
    )
    n_rows, n_train, n_test = (
        sum(row[name] for row in rows) for name in ("n_rows", "n_train", "n_test")
    )
    assert abs(n_train - 0.7 * n_rows) <= 2.5 * math.sqrt(n_rows)

    nodes = brute_force.id3(
        [row for row in rows for _ in range(row["n_train"])], HELPFULNESS, 200
    )
    leaves = [
        (set(path.split("/")[1:]), label)
        for path, kind, _, _, label, _ in nodes
        if kind != "split"
    ]
    n_correct = sum(
        row["n_test"] for row in rows if row["prediction"] == row["helpful"]
    )
    for row in rows:
        row_conditions = {
            f"{name}={brute_force.text(row[name])}" for name in HELPFULNESS.names
        }
        (label,) = (
            label for conditions, label in leaves if conditions <= row_conditions
        )
        assert brute_force.text(row["prediction"]) == label
        assert row["accuracy_pct"] == pytest.approx(100 * n_correct / n_test)


def test_sampled_gain_uses_unbiased_ten_percent_sample(spark, data_dir):
    contingency_rows = run_duckdb_query(
        statistics_sql.CONTINGENCY_COUNTS, data_dir
    ).fetchall()
    exact_counts = {
        (attribute, value, helpful): n_rows
        for attribute, value, helpful, n_rows, *_ in contingency_rows
    }
    rows = estimates.sampled_information_gain(spark, data_dir).collect()
    assert len(rows) == 10
    tables = defaultdict(list)
    for row in rows:
        tables[row.attribute].append([row.n_helpful, row.n_unhelpful])
        for helpful, n_sampled in [(True, row.n_helpful), (False, row.n_unhelpful)]:
            n_total = exact_counts[row.attribute, row.value, helpful]
            assert abs(n_sampled - n_total / 10) <= 2 * math.sqrt(n_total) + 1
    assert len({sum(map(sum, table)) for table in tables.values()}) == 1
    assert [row.gain for row in rows] == pytest.approx(
        [brute_force.gain(tables[row.attribute]) for row in rows]
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths_sql = f"WITH {features()} SELECT product_category, list_sort(list(body_length)) FROM features GROUP BY ALL"
    lengths = dict(run_duckdb_query(lengths_sql, data_dir).fetchall())
    rows = estimates.approx_body_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(lengths)
    for category, pct, n_rows, length in rows:
        min_rank = bisect_left(lengths[category], length) + 1
        max_rank = bisect_right(lengths[category], length)
        tolerance = 0.005 * n_rows + 1
        assert n_rows == len(lengths[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * pct / 100 <= max_rank + tolerance


def test_approx_domain_sizes_are_close_to_exact_distinct_counts(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT marketplace, '{name}', count({name}), count(DISTINCT {name}) FROM reviews GROUP BY marketplace"
        for name in estimates.SIZED_COLUMNS
    )
    exact_counts = {
        row[:2]: row[2:] for row in run_duckdb_query(counts_sql, data_dir).fetchall()
    }
    rows = estimates.approx_domain_sizes(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_non_null, n_distinct = exact_counts[row.marketplace, row.attribute]
        assert (row.n_filled, row.too_wide) == (n_non_null, row.approx_values > 100)
        assert row.approx_values == pytest.approx(n_distinct, rel=0.03)


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    reviews = pq.read_table(table_path(data_dir, "reviews")).to_pylist()
    column_values = (
        (name, row[name]) for row in reviews for name in estimates.WIDE_COLUMNS
    )
    exact_counts = Counter(
        (name, str(value)) for name, value in column_values if value is not None
    )
    approx_counts = {
        (name, value): n
        for name, value, n in estimates.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        value
        for value, n_rows in exact_counts.items()
        if n_rows >= 0.005 * len(reviews)
    } <= approx_counts.keys()
    for value, n_rows in approx_counts.items():
        assert exact_counts[value] >= 0.0025 * len(reviews)
        assert abs(n_rows - exact_counts[value]) <= 0.0005 * len(reviews)


def test_bootstrap_error_approximates_clustered_standard_error(spark, data_dirs):
    per_customer_sql = f"""WITH RECURSIVE {default_tree_ctes()}
        SELECT count(*), count(*) FILTER (is_correct) FROM scored WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    customer_counts = run_duckdb_query(per_customer_sql, data_dirs["sample"]).fetchall()
    n_test, n_correct = map(sum, zip(*customer_counts))
    sum_squared_residuals = sum(
        (correct - size * n_correct / n_test) ** 2 for size, correct in customer_counts
    )
    result = validation.bootstrap_accuracy(spark, data_dirs["sample"]).first()
    assert result[:3] == pytest.approx(
        (len(customer_counts), n_test, 100 * n_correct / n_test)
    )
    assert result.std_error_pct == pytest.approx(
        100 * math.sqrt(sum_squared_residuals) / n_test, rel=0.2
    )
    assert_rows(
        validation.bootstrap_accuracy(spark, data_dirs["empty"]), [(0, 0, None, None)]
    )


def test_numeric_tree_scores_each_test_review_once_with_accuracy_comparable_to_id3(
    spark, data_dir
):
    id3_sql = f"SELECT DISTINCT review_id, helpful, is_correct FROM ({training_sql.ID3_PREDICT})"
    id3_rows = run_duckdb_query(id3_sql, data_dir).fetchall()
    rows = training.numeric_tree_baseline(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in id3_rows)
    assert len({row.probability for row in rows}) <= 32
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability >= 0.5)
        for row in rows
    )
    if len(rows) >= 5000:
        assert sum(row.prediction == row.helpful for row in rows) >= sum(
            row[2] for row in id3_rows
        ) - 0.015 * len(rows)


def test_forest_predicts_majority_vote_of_saved_trees(spark, data_dir, tmp_path):
    result_df = traits.bagged_trait_forest(spark, data_dir, tmp_path)
    trees = defaultdict(list)
    for node in VersionedTable(spark, f"{tmp_path}/nodes").read().collect():
        trees[node.tree].append(node.asDict())
    rows = collect_clean_traits(spark, data_dir)
    n_train = sum(row["is_train"] for row in rows)
    sample_sizes = [max(node["n_rows"] for node in nodes) for nodes in trees.values()]
    assert sample_sizes == pytest.approx([n_train] * 15, abs=4 * math.sqrt(n_train))
    assert len(set(sample_sizes)) > 5 or not rows

    expected = []
    for row in (row for row in rows if not row["is_train"]):
        votes = Counter(
            sorted(
                filter(
                    None, (brute_force.predict(nodes, row) for nodes in trees.values())
                )
            )
        )
        expected.append(
            (
                row["review_id"],
                row["verdict"],
                *(votes.most_common(1)[0] if votes else (None, 0)),
            )
        )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("tables", "least_rows", "most_points_lost"),
    [("sample", 2000, 6), ("large", 20000, 2)],
)
def test_forest_accuracy_approaches_single_tree_with_more_rows(
    spark, data_dirs, tables, least_rows, most_points_lost
):
    data_dir = data_dirs[tables]
    task = verdict_task(spark, data_dir)
    split_df = keyed_split(read_table(spark, data_dir, "review_traits"), "review_id")
    tree = TreeModel(
        grow_deep_trees(
            encode_rows(split_df.filter("is_train"), task), task, relative_threshold
        )
    )
    baseline = accuracy(
        tree.predict(clean_rows(split_df.filter("NOT is_train"), task), task.target)
    ).first()
    n_correct = (
        traits.bagged_trait_forest(spark, data_dir)
        .filter("prediction = verdict")
        .count()
    )
    assert baseline.n_rows >= least_rows
    assert 100 * n_correct / baseline.n_rows >= baseline.accuracy_pct - most_points_lost


def test_shuffled_accuracy_approximates_mean_over_all_permutations(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    all_nodes = pq.read_table(table_path(data_dir, "saved_trees")).to_pylist()
    nodes = [node for node in all_nodes if node["model_name"] == "verdict_v1"]
    rows = collect_clean_traits(spark, data_dir)

    def compute_accuracy_pct(**overrides: str) -> float:
        return (
            100
            * sum(
                brute_force.predict(nodes, row | overrides) == row["verdict"]
                for row in rows
            )
            / len(rows)
        )

    result = traits.permutation_importance(spark, data_dir).collect()
    assert sorted(row.trait for row in result) == sorted(TRAITS)
    for trait, accuracy_pct, shuffled_pct, importance_pct in result:
        value_counts = Counter(row[trait] for row in rows)
        mean = sum(
            n_rows / len(rows) * compute_accuracy_pct(**{trait: value})
            for value, n_rows in value_counts.items()
        )
        assert accuracy_pct == pytest.approx(compute_accuracy_pct())
        assert shuffled_pct == pytest.approx(mean, abs=125 / math.sqrt(len(rows)))
        assert importance_pct == accuracy_pct - shuffled_pct
        assert importance_pct == 0 or any(
            node["split_attribute"] == trait for node in nodes
        )
    assert traits.permutation_importance(spark, data_dirs["empty"]).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        training.helpfulness_random_holdout,
        estimates.sampled_information_gain,
        validation.bootstrap_accuracy,
        traits.permutation_importance,
        traits.bagged_trait_forest,
    ],
)
def test_result_is_deterministic_per_seed(spark, data_dirs, job):
    first_run = job(spark, data_dirs["awkward"], seed=1).collect()
    assert_rows(job(spark, data_dirs["awkward"], seed=1), first_run)
    assert set(job(spark, data_dirs["awkward"], seed=2).collect()) != set(first_run)
