"""Declared and observed domains of categorical columns, and row validation against them."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, ByteType, IntegerType, ShortType

from gainwood.functions.sql import literal_array, quote
from gainwood.operators.frames import collect_small, extend, unpivot_as_text, summarize
from gainwood.task import Attribute, Task

OnInvalid = Literal["drop", "fail"]

_IS_CLEAN = "least(array_min(_codes), _label) >= 0"


def declared_task(domains: DataFrame, attributes: Sequence[str], target: str) -> Task:
    """Build a task from a domain table with ``attribute``, ``value`` and ``ordinal`` columns."""
    columns = [*attributes, target]
    declared_df = domains.filter(domains.attribute.isin(columns)).select(
        "ordinal", "value", "attribute"
    )
    domain_rows = sorted(declared_df.collect())
    *feature_attrs, target_attr = (
        Attribute(
            name,
            tuple(
                dict.fromkeys(row.value for row in domain_rows if row.attribute == name)
            ),
        )
        for name in columns
    )
    return Task(tuple(feature_attrs), target_attr)


def observed_task(
    df: DataFrame, attributes: Sequence[str], target: str, max_values: int = 1_000_000
) -> Task:
    """Infer a task's domains from the distinct non-null values, sorted ascending but with true before false.

    Every value becomes a branch, so more than ``max_values`` values in total raises an error. This usually
    indicates a mistake, such as using a key column as an attribute.
    """
    columns = [*attributes, target]
    distinct_df = unpivot_as_text(df, columns).filter("value IS NOT NULL").distinct()
    domain_rows = collect_small(
        distinct_df, max_values, "distinct values; bucket the wide columns first"
    )

    def infer_domain(name: str) -> tuple:
        string_values = sorted(
            row.value for row in domain_rows if row.attribute == name
        )
        match df.schema[name].dataType:
            case BooleanType():
                return tuple(value == "true" for value in reversed(string_values))
            case ByteType() | ShortType() | IntegerType():
                return tuple(sorted(map(int, string_values)))
        return tuple(string_values)

    *feature_attrs, target_attr = (
        Attribute(name, infer_domain(name)) for name in columns
    )
    return Task(tuple(feature_attrs), target_attr)


def clean_rows(df: DataFrame, task: Task, on_invalid: OnInvalid = "drop") -> DataFrame:
    """Return rows whose attributes and target all have declared values. Invalid rows are dropped or fail the job."""
    return _select_clean(df, task, [quote(name) for name in df.columns], on_invalid)


def validate_rows(df: DataFrame, task: Task) -> DataFrame:
    """Return each input row as the struct ``given``, with its ``codes``, ``label`` and ``invalid_columns``.

    ``invalid_columns`` is a comma-separated list of columns with null or undeclared values, or null for a valid row.
    """
    input_struct = f"struct({', '.join(map(quote, df.columns))}) AS given"
    encoded_df = _select_if(df, task, "true", [input_struct, "_codes", "_label"])
    invalid_columns_expr = (
        f"IF({_IS_CLEAN}, NULL, {_invalid_columns(task)}) AS invalid_columns"
    )
    return encoded_df.selectExpr(
        "given", "_codes AS codes", "_label AS label", invalid_columns_expr
    )


def encode_rows(
    df: DataFrame, task: Task, keep: Sequence[str] = (), on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Encode valid rows, returning the ``keep`` expressions, an array of attribute ``codes`` and a ``label`` code."""
    return _select_clean(
        df, task, [*keep, "_codes AS codes", "_label AS label"], on_invalid
    )


def encoded_target(task: Task) -> Attribute:
    """Return the target attribute for the ``label`` column of encoded rows."""
    return Attribute("label", tuple(range(len(task.target.values))))


def audit_domains(
    df: DataFrame, domains: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """List every declared or observed value of ``columns``, with its ``ordinal``, ``n_rows`` and ``status``.

    The status is ``used``, ``unused``, ``undeclared``, or ``missing`` for null.
    """
    observed_df = unpivot_as_text(df, columns).selectExpr("*", "1L AS n_rows")
    declared_df = domains.filter(domains.attribute.isin(list(columns))).selectExpr(
        "*", "0L AS n_rows"
    )
    combined_df = observed_df.unionByName(declared_df, allowMissingColumns=True)
    return summarize(
        combined_df,
        ["attribute", "value"],
        ordinal="max(ordinal)",
        n_rows="sum(n_rows)",
    ).selectExpr(
        "*",
        """CASE WHEN value IS NULL THEN 'missing' WHEN ordinal IS NULL THEN 'undeclared'
                WHEN n_rows > 0 THEN 'used' ELSE 'unused' END AS status""",
    )


def _select_clean(
    df: DataFrame, task: Task, columns: Sequence[str], on_invalid: OnInvalid
) -> DataFrame:
    error_expr = (
        f"raise_error(concat('null or undeclared value in ', {_invalid_columns(task)}))"
    )
    return _select_if(
        df,
        task,
        _IS_CLEAN,
        columns,
        otherwise={"drop": "NULL", "fail": error_expr}[on_invalid],
    )


def _select_if(
    df: DataFrame,
    task: Task,
    condition: str,
    columns: Sequence[str],
    otherwise: str = "NULL",
) -> DataFrame:
    """Select columns from the rows whose ``_codes`` and ``_label`` satisfy ``condition``.

    With a filter, predicate pushdown would recompute all the codes in a generated method too large for
    the JVM to compile. A generator is not pushed down and gets its own generated method.
    """
    encoded_df = extend(df, _codes=task.codes_sql(), _label=task.target.code_sql())
    return encoded_df.selectExpr(
        f"inline(IF({condition}, array(struct({', '.join(columns)})), {otherwise}))"
    )


def _invalid_columns(task: Task) -> str:
    column_names = literal_array(task.columns, "STRING")
    invalid_names = f"zip_with({column_names}, array_append(_codes, _label), (_name, _code) -> IF(_code < 0, _name, NULL))"
    return f"array_join({invalid_names}, ',')"
