"""Command line for the library's end-to-end jobs."""

import argparse
import inspect
import time
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.sql import quote
from gainwood.operators.domains import declared_task, observed_task
from gainwood.operators.features import featurize_unvoted
from gainwood.operators.frames import summarize
from gainwood.operators.ingestion import count_by_file, validate_lines
from gainwood.operators.model import TreeModel
from gainwood.operators.training import classify_table, relative_threshold
from gainwood.operators.tree import Tree
from gainwood.plans.catalog import JOBS
from gainwood.plans.files import ingest_files, train_on_files
from gainwood.sources.review_files import FIELDS, ReviewFiles
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize, resolve_work_dir
from gainwood.streaming.sinks import FileIngestion

# Spark error conditions caused by bad input, which are reported as a message rather than a traceback.
_INPUT_ERRORS = (
    "PATH_NOT_FOUND",
    "USER_RAISED_EXCEPTION",
    "UNRESOLVED_COLUMN.WITH_SUGGESTION",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command on the cluster specified by the standard Spark configuration."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except PySparkException as error:
        if error.getCondition() not in _INPUT_ERRORS:
            raise
        raise SystemExit(f"gainwood: {error.getMessage()}") from error


def _run_helpfulness(args: argparse.Namespace) -> None:
    """Train the helpfulness tree on a folder of review files, store it, and print it with its hold-out accuracy."""
    files = ReviewFiles(_get_spark_session(), args.folder)
    start_time = time.perf_counter()
    tree_path = resolve_work_dir(files.spark, "helpfulness", args.tree)
    node_table = VersionedTable(files.spark, tree_path)
    options = {
        name: getattr(args, name)
        for name in ("on_malformed", "header", "seed", "split")
    }
    eval_df = train_on_files(files, node_table, [args.threshold], **options)
    result = summarize(
        eval_df,
        ["n_malformed", "accuracy_pct"],
        n_train="sum(n_train)",
        n_test="sum(n_test)",
    ).first()
    print(
        f"Records: {result.n_train} for training, {result.n_test} for testing, {result.n_malformed} malformed"
    )
    print(
        *Tree(
            [node.asDict() for node in node_table.read().orderBy("path").collect()]
        ).outline(),
        sep="\n",
    )
    print(f"The tree is in {tree_path}")
    print(
        f"Accuracy: {result.accuracy_pct:.4f}%"
        if result.n_test
        else "Accuracy: unknown without test records"
    )
    print(f"Elapsed: {time.perf_counter() - start_time:.1f} s")


def _run_validate(args: argparse.Namespace) -> None:
    """Report validation results for each file in a folder, and exit with an error if any has a malformed line."""
    files = ReviewFiles(_get_spark_session(), args.folder)
    header = files.header() if args.header is None else args.header
    report_df = materialize(validate_lines(files.numbered_lines(), header))
    _output_result(report_df.orderBy("passes_strict", "file_name"), args)
    if n_invalid_files := report_df.filter("NOT passes_strict").count():
        raise SystemExit(f"Files with malformed lines: {n_invalid_files}")


def _run_ingest(args: argparse.Namespace) -> None:
    """Ingest a folder of review files, and report the number of feature rows and quarantined rows per file."""
    _output_result(
        count_by_file(
            ingest_files(
                ReviewFiles(_get_spark_session(), args.folder), args.table, args.header
            )
        ),
        args,
    )


def _run_watch(args: argparse.Namespace) -> None:
    """Incrementally ingest new files from a folder, once or at an interval."""
    files = ReviewFiles(_get_spark_session(), args.folder)
    job = FileIngestion(files.spark, args.work_dir, args.interval)
    job.start(files.watch(args.files_per_batch), args.header).awaitTermination()
    _output_result(count_by_file(job.read()), args)


def _run_classify(args: argparse.Namespace) -> None:
    """Train a tree on any categorical Parquet table and report its hold-out confusion matrix."""
    spark = _get_spark_session()
    df = spark.read.parquet(args.table)
    if args.domains:
        task = declared_task(
            spark.read.parquet(args.domains), args.attributes, args.target
        )
    else:
        task = observed_task(df, args.attributes, args.target)
    threshold = relative_threshold if args.threshold is None else args.threshold
    work_dir = resolve_work_dir(spark, "classify", args.work_dir)
    confusion_df = classify_table(df, task, args.key, threshold, work_dir, args.seed)
    _output_result(confusion_df.orderBy(quote(args.target), "prediction"), args)
    print(f"The tree and the quarantine are in {work_dir}")


def _score(args: argparse.Namespace) -> None:
    """Score a Parquet table with a saved tree, adding each row's node and prediction."""
    spark = _get_spark_session()
    model = TreeModel(VersionedTable(spark, args.nodes).read(), by=args.by)
    df = spark.read.parquet(args.table)
    _output_result(
        model.route(featurize_unvoted(df, ["review_id"]) if args.reviews else df), args
    )


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of review tables."""
    job = JOBS[args.job]
    kwargs = {
        name: value
        for name in ("work_dir", "seed", "threshold")
        if (value := getattr(args, name)) is not None
    }
    if unsupported := kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {' and no '.join(sorted(unsupported))}")
    _output_result(job(_get_spark_session(), args.data_dir, **kwargs), args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        )
    )


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("gainwood").getOrCreate()
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        result_df.show(args.rows, truncate=False)
        return
    table = VersionedTable(result_df.sparkSession, args.output)
    table.publish(result_df)
    print(f"The result is in {table.latest().path}")


def _build_parser() -> argparse.ArgumentParser:
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument("folder", help="folder of tab-separated review files")
    input_options.add_argument(
        "--header", help="the header line (default: the first line of the first file)"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="store the whole result in this table instead of showing its first rows",
    )
    output_options.add_argument("--rows", type=int, default=50, help="rows to show")

    parser = argparse.ArgumentParser(prog="gainwood", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    helpfulness = add_command("helpfulness", _run_helpfulness, input_options)
    helpfulness.add_argument(
        "--threshold",
        type=int,
        default=DEFAULT_THRESHOLD,
        help="largest node that is not split",
    )
    helpfulness.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    helpfulness.add_argument("--seed", type=int, default=DEFAULT_SEED)
    helpfulness.add_argument(
        "--split",
        choices=["random", "by-id"],
        default="random",
        help="by-id: by review id",
    )
    helpfulness.add_argument(
        "--tree", help="where to store the node table (default: in the shared folder)"
    )

    add_command("validate", _run_validate, input_options, output_options)
    add_command("ingest", _run_ingest, input_options, output_options).add_argument(
        "table", help="where to store the rows"
    )

    watch = add_command("watch", _run_watch, output_options)
    watch.add_argument("folder", help="folder in which review files arrive")
    watch.add_argument(
        "work_dir", help="where to keep the rows and the record of ingested files"
    )
    watch.add_argument(
        "--header",
        default="\t".join(FIELDS),
        help="the header line (default: the standard one)",
    )
    watch.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    watch.add_argument("--files-per-batch", type=int)

    classify = add_command("classify", _run_classify, output_options)
    classify.add_argument("table", help="Parquet file or folder")
    classify.add_argument(
        "--attributes",
        nargs="+",
        required=True,
        help="columns to split on; earlier ones win ties",
    )
    classify.add_argument("--target", required=True, help="column to predict")
    classify.add_argument(
        "--key", required=True, help="column that decides a row's side of the split"
    )
    classify.add_argument(
        "--domains",
        help="Parquet table of attribute, value and ordinal (default: the values found)",
    )
    classify.add_argument(
        "--threshold",
        type=int,
        help="default: a thousandth of the training rows, at least 100",
    )
    classify.add_argument("--seed", type=int, default=DEFAULT_SEED)
    classify.add_argument(
        "--work-dir", help="where to store the tree and the quarantine"
    )

    score = add_command("score", _score, output_options)
    score.add_argument("table", help="Parquet file or folder")
    score.add_argument(
        "nodes",
        help="a stored tree, such as the table 'nodes' in the work folder of a training job",
    )
    score.add_argument(
        "--by",
        nargs="+",
        default=[],
        help="the columns that choose among several stored trees",
    )
    score.add_argument(
        "--reviews",
        action="store_true",
        help="the rows are raw reviews; derive their attributes first",
    )

    run = add_command("run", _run_job, output_options)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the command 'jobs'"
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--work-dir",
        help="where the job stores its tables; give the same one to resume",
    )
    run.add_argument("--seed", type=int)
    run.add_argument("--threshold", type=int)

    add_command("jobs", _list_jobs)
    return parser
