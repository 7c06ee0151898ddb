"""Jobs on the wide review traits table, whose label is the four-class editor verdict."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.sql import literal
from gainwood.operators import inspection
from gainwood.operators.bagging import predict_by_vote, train_bagged_trees
from gainwood.operators.baselines import predict_naive_bayes
from gainwood.operators.deep_trees import grow_deep_trees
from gainwood.operators.domains import audit_domains, clean_rows, encode_rows
from gainwood.operators.frames import extend
from gainwood.operators.interactions import score_attribute_pairs, select_forward
from gainwood.operators.sampling import keyed_split
from gainwood.operators.training import classify_table, relative_threshold
from gainwood.plans.common import VERDICT_MODEL, load_saved_model, verdict_task
from gainwood.sources.tables import TRAITS, read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import resolve_work_dir
from gainwood.task import Task


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the observed trait and verdict values against their declared domains.

    Returns one row per column and declared or observed value, to show which values would be rejected
    before training starts.
    """
    domains = read_table(spark, data_dir, "trait_domains")
    return audit_domains(
        read_table(spark, data_dir, "review_traits"), domains, [*TRAITS, "verdict"]
    )


def trait_pair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trait pairs that are redundant or that predict the verdict only through their interaction.

    A greedy tree misses such interactions because neither trait has any information gain alone. Only
    valid rows are used.
    """
    task, traits_df = _load_traits(spark, data_dir)
    return score_attribute_pairs(traits_df, task).withColumnsRenamed(
        {"attribute_a": "trait_a", "attribute_b": "trait_b"}
    )


def forward_trait_selection(
    spark: SparkSession, data_dir: str, n_steps: int = 5
) -> DataFrame:
    """Run greedy forward selection on the traits, maximizing joint information gain for the verdict.

    Returns one row per step. A high number of value combinations indicates that the gain may be due to
    overfitting.
    """
    task, traits_df = _load_traits(spark, data_dir)
    return select_forward(traits_df, task, n_steps).withColumnRenamed(
        "attribute", "trait"
    )


def id3_train_traits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the verdict tree on the valid training rows and save it.

    Each level is checkpointed so an interrupted run can resume. The threshold scales with the row count
    to keep the tree size stable. Returns one row per node.
    """
    work_dir = resolve_work_dir(spark, "id3_train_traits", work_dir)
    task, train_df, _ = _load_train_test_traits(spark, data_dir)
    nodes = grow_deep_trees(
        encode_rows(train_df, task),
        task,
        relative_threshold,
        progress_dir=f"{work_dir}/progress",
    )
    saved_nodes = VersionedTable(spark, f"{work_dir}/nodes").publish(nodes.drop("tree"))
    return saved_nodes.select(
        "path", "depth", "kind", "split_attribute", "gain", "prediction", "n_rows"
    )


def classify_traits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the traits pipeline: split, quarantine invalid training rows, train, and compute the confusion matrix.

    Returns one row per actual and predicted verdict, with null for no prediction. Test rows may have
    invalid trait values.
    """
    task, traits_df = _load_traits(spark, data_dir)
    work_dir = resolve_work_dir(spark, "classify_traits", work_dir)
    return classify_table(traits_df, task, "review_id", relative_threshold, work_dir)


def bagged_trait_forest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    n_trees: int = 15,
) -> DataFrame:
    """Train and save a bagged ensemble of verdict trees, then predict the held-out rows by majority vote.

    Returns one row per valid test review with the predicted verdict and its vote count. All trees share
    one node table.
    """
    task, train_df, test_df = _load_train_test_traits(spark, data_dir)
    nodes = train_bagged_trees(
        train_df, task, "review_id", relative_threshold, n_trees, seed
    )
    saved_nodes = VersionedTable(
        spark, f"{resolve_work_dir(spark, 'bagged_trait_forest', work_dir)}/nodes"
    ).publish(nodes)
    return predict_by_vote(test_df, saved_nodes, task, keep=["review_id", "verdict"])


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out verdicts with naive Bayes as a baseline for the verdict tree.

    Returns one row per valid test review with the most likely verdict and its probability.
    """
    task, train_df, test_df = _load_train_test_traits(spark, data_dir)
    return predict_naive_bayes(train_df, test_df, task, keep=["review_id", "verdict"])


def score_traits(
    spark: SparkSession, data_dir: str, model_name: str = VERDICT_MODEL
) -> DataFrame:
    """Score all trait rows, valid or not, with a saved tree. ``is_correct`` is null for unlabelled rows.

    A row whose value has no matching branch stops at that split without a prediction. Traits outside its
    decision path are ignored.
    """
    routed = load_saved_model(spark, data_dir, model_name).route(
        read_table(spark, data_dir, "review_traits")
    )
    is_correct = "IF(verdict IS NULL, NULL, prediction <=> verdict) AS is_correct"
    return routed.selectExpr("review_id", "node_id", "depth", "prediction", is_correct)


def node_row_counts(
    spark: SparkSession, data_dir: str, model_name: str = VERDICT_MODEL
) -> DataFrame:
    """Count the rows that reach and the rows that stop at each node of a saved tree.

    Use this to find unused branches and nodes where rows stop without a prediction.
    """
    model = load_saved_model(spark, data_dir, model_name)
    return inspection.count_node_visits(
        read_table(spark, data_dir, "review_traits"), model
    )


def tree_rules(
    spark: SparkSession, data_dir: str, model_name: str = VERDICT_MODEL
) -> DataFrame:
    """Convert the leaves of a saved tree to decision rules and evaluate them on the labelled rows.

    Confidence is the fraction of a leaf's rows predicted correctly. Lift is the confidence divided by the
    base rate of the predicted verdict.
    """
    labelled_df = read_table(spark, data_dir, "review_traits").filter(
        "verdict IS NOT NULL"
    )
    return inspection.leaf_rules(
        labelled_df, load_saved_model(spark, data_dir, model_name), "verdict"
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, model_name: str = VERDICT_MODEL
) -> DataFrame:
    """Explain a saved tree's predictions by each trait's contribution to the predicted verdict's probability.

    Returns one row per predicted review and decision path step. Probabilities are estimated from the
    labelled rows.
    """
    traits_df = read_table(spark, data_dir, "review_traits")
    model = load_saved_model(spark, data_dir, model_name)
    return inspection.explain_predictions(
        traits_df, model, "verdict", ["review_id"]
    ).withColumnRenamed("attribute", "trait")


def prune_saved_tree(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = VERDICT_MODEL,
) -> DataFrame:
    """Prune a saved tree on the valid rows, save the pruned model, and return the nodes reached by any row.

    A split is replaced by a leaf if that does not increase the error count, so the pruned tree is at
    least as accurate on these rows.
    """
    task, traits_df = _load_traits(spark, data_dir)
    pruned = inspection.prune_tree(
        clean_rows(traits_df, task),
        load_saved_model(spark, data_dir, model_name),
        task.target,
    )
    nodes_table = VersionedTable(
        spark, f"{resolve_work_dir(spark, 'prune_saved_tree', work_dir)}/nodes"
    )
    saved_nodes = nodes_table.publish(
        extend(pruned, model_name=literal(f"{model_name}_pruned"))
    )
    return saved_nodes.filter("n_rows > 0").select(
        "node_id", "kind", "prediction", "n_rows", "n_errors", "was_pruned"
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_name: str = VERDICT_MODEL,
) -> DataFrame:
    """Measure the drop in a saved tree's accuracy when each trait is permuted across the valid rows.

    Returns one row per trait. A trait that the tree never splits on has an importance of exactly 0.
    """
    task, traits_df = _load_traits(spark, data_dir)
    model = load_saved_model(spark, data_dir, model_name)
    importance = inspection.permutation_importance(
        traits_df, model, task, "review_id", seed
    )
    return importance.withColumnRenamed("attribute", "trait")


def _load_traits(spark: SparkSession, data_dir: str) -> tuple[Task, DataFrame]:
    return verdict_task(spark, data_dir), read_table(spark, data_dir, "review_traits")


def _load_train_test_traits(
    spark: SparkSession, data_dir: str
) -> tuple[Task, DataFrame, DataFrame]:
    task, traits_df = _load_traits(spark, data_dir)
    split_df = keyed_split(traits_df, "review_id")
    return task, split_df.filter("is_train"), split_df.filter("NOT is_train")
