"""Safe quoting of identifiers and literals in Spark SQL expressions."""

import json
from collections.abc import Iterable

# "$" is escaped because Spark substitutes "${...}" in SQL text, even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: bool | int | float | str | None) -> str:
    """Format a scalar value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value).lower()


def array(exprs: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(exprs)})"


def literal_array(values: Iterable, element_type: str) -> str:
    """Build a small array of scalar literals, cast so that it keeps its type when empty."""
    return f"CAST({array(map(literal, values))} AS ARRAY<{element_type}>)"


def constant(value: list, data_type: str) -> str:
    """Build a large or nested array that Catalyst constant-folds into a single literal before execution."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, {literal(data_type)})"


def as_text(name: str) -> str:
    """Cast a column to string, matching how node tables store its values."""
    return f"CAST({quote(name)} AS STRING)"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings that are each evaluated once. Later bindings can reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
