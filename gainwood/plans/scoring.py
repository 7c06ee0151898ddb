"""Jobs that apply and compare the saved helpfulness trees."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.operators.counts import (
    count_cells,
    declared_cells_sql,
    merge_counts,
    weighted_rows,
    with_empty_cells,
)
from gainwood.operators.evaluation import binary_metrics, compare_predictions
from gainwood.operators.features import HELPFUL, HELPFULNESS, featurize_unvoted
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import group_key, as_of_join, salted_lookup_join
from gainwood.operators.model import TreeModel
from gainwood.plans.common import HELPFULNESS_MODEL, review_features, load_saved_model
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize_rows, resolve_work_dir


def score_new_reviews(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = HELPFULNESS_MODEL,
) -> DataFrame:
    """Predict the helpfulness of every distinct new review with a saved tree, and publish the predictions.

    Returns the published rows, with the final node each review reached. Only leaf nodes yield a prediction.
    """
    reviews = featurize_unvoted(
        read_table(spark, data_dir, "new_reviews"), ["review_id", "product_id"]
    ).distinct()
    scored = load_saved_model(spark, data_dir, model_name).predict(reviews, HELPFUL)
    output_table = VersionedTable(
        spark, f"{resolve_work_dir(spark, 'score_new_reviews', work_dir)}/predictions"
    )
    return output_table.publish(
        scored.select("review_id", "product_id", "node_id", "prediction")
    )


def score_with_product_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = HELPFULNESS_MODEL,
) -> DataFrame:
    """Score every distinct archived review with its product's tree, and publish the predictions.

    Products without a tree fall back to the shared model, but a null prediction from a product's tree
    stays null. The node table scales with the number of products and stays distributed. Only each
    product's distinct cells, at most 36, are routed through its tree.
    """
    reviews = materialize_rows(
        review_features(spark, data_dir, ["review_id", "product_id"]).distinct()
    )
    join_keys = ["product_id", *HELPFULNESS.names]
    trees = TreeModel(read_table(spark, data_dir, "product_trees"), by=["product_id"])
    cell_predictions = trees.predict(
        reviews.select(*join_keys).distinct(), HELPFUL
    ).filter("node_id IS NOT NULL")
    cell_predictions = cell_predictions.selectExpr(
        f"{group_key(join_keys)} AS cell", "struct(node_id, prediction) AS own"
    )
    keyed_reviews = reviews.selectExpr(
        "review_id", "helpful", f"{group_key(join_keys)} AS cell"
    )
    joined = salted_lookup_join(
        keyed_reviews, cell_predictions, "cell", "review_id"
    ).select("review_id", "helpful", "cell.*", "own")
    scored = extend(
        load_saved_model(spark, data_dir, model_name).predict(joined, HELPFUL),
        answer="coalesce(own, struct(node_id, prediction))",
    )
    output_table = VersionedTable(
        spark,
        f"{resolve_work_dir(spark, 'score_with_product_trees', work_dir)}/predictions",
    )
    return output_table.publish(
        scored.selectExpr(
            "review_id",
            "product_id",
            "own IS NOT NULL AS own_tree",
            "answer.*",
            "answer.prediction <=> helpful AS is_correct",
        )
    )


def score_as_released(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct new review with the model that was live at submission time, if any.

    A model is live from its release until the next one. Ties on release time go to the model name that
    sorts last.
    """
    submitted = featurize_unvoted(
        read_table(spark, data_dir, "new_reviews"), ["review_id", "submitted_at"]
    )
    releases = _read_model_registry(spark, data_dir).filter("released_at IS NOT NULL")
    reviews = as_of_join(
        submitted.distinct(), "submitted_at", releases, "released_at", "model_name"
    )
    scored = _load_registered_models(spark, data_dir, releases).predict(
        reviews, HELPFUL
    )
    return scored.select("review_id", "model_name", "node_id", "prediction")


def evaluate_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, precision and recall of every registered helpfulness model on the full archive.

    Rows without a prediction are counted separately, and lower both accuracy and recall.
    """
    return binary_metrics(
        _score_archive(spark, data_dir), HELPFUL, ["model_name"], weight="n_rows"
    )


def compare_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disagreements and correct predictions on the archive for each pair of registered helpfulness models.

    Two null predictions count as an agreement, with both models incorrect. Pairs are formed over aggregated
    cells rather than individual reviews.
    """
    cell_predictions = summarize(
        _score_archive(spark, data_dir),
        [*HELPFULNESS.names, "helpful", "n_rows"],
        answers="sort_array(collect_set(struct(model_name, prediction)))",
    )
    model_pairs = cell_predictions.selectExpr(
        "*", "posexplode(answers) AS (n_earlier, answer)"
    ).selectExpr(
        "*",
        "answer.model_name AS model_a",
        "answer.prediction AS prediction_a",
        "inline(slice(answers, n_earlier + 2, size(answers))) AS (model_b, prediction_b)",
    )
    return compare_predictions(
        model_pairs, HELPFUL, ["model_a", "model_b"], weight="n_rows"
    )


def _read_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_releases").filter(
        "target_name = 'helpful'"
    )


def _load_registered_models(
    spark: SparkSession, data_dir: str, register: DataFrame
) -> TreeModel:
    nodes = read_table(spark, data_dir, "saved_trees")
    return TreeModel(nodes.join(register, "model_name", "left_semi"), by=["model_name"])


def _score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into one weighted row per cell and label, and score it with each registered model."""
    registry = _read_model_registry(spark, data_dir).select("model_name")
    cell_counts = with_empty_cells(
        count_cells(review_features(spark, data_dir), HELPFULNESS), HELPFULNESS
    )
    cells = registry.selectExpr("*", f"inline({declared_cells_sql(HELPFULNESS)})")
    cells = cells.join(
        merge_counts(cell_counts, HELPFUL, HELPFULNESS.names), HELPFULNESS.names
    )
    return _load_registered_models(spark, data_dir, registry).predict(
        weighted_rows(cells, HELPFUL), HELPFUL
    )
