"""Classification task definition: categorical attributes and a target, each with an ordered domain."""

import math
import zlib
from dataclasses import dataclass

from gainwood.functions.sql import (
    array,
    as_text,
    constant,
    literal,
    literal_array,
    quote,
)

# Maximum domain size to encode with a CASE expression. Larger domains use a hash lookup.
_MAX_LISTED_VALUES = 32


@dataclass(frozen=True)
class Attribute:
    """A categorical column and its declared values.

    The value order determines the branch order of a split and, for a target, the tie-breaking order
    between classes. A column of any type can be declared with string values.
    """

    name: str
    values: tuple[bool, ...] | tuple[int, ...] | tuple[str, ...]

    def __post_init__(self) -> None:
        if len(set(self.values)) != len(self.values) or None in self.values:
            raise ValueError(f"the values of {self.name} must be distinct and not null")

    @property
    def data_type(self) -> str:
        """The SQL type of the values."""
        if all(isinstance(value, str) for value in self.values):
            return "STRING"
        return "BOOLEAN" if isinstance(self.values[0], bool) else "INT"

    @property
    def texts(self) -> tuple[str, ...]:
        """The values in the string form stored in node tables."""
        return tuple(
            value if isinstance(value, str) else literal(value) for value in self.values
        )

    def value_sql(self) -> str:
        """Return SQL for the column value, in a type that compares exactly with the declared values."""
        return as_text(self.name) if self.data_type == "STRING" else quote(self.name)

    def domain_sql(self) -> str:
        """Return the declared values as a SQL array literal."""
        return literal_array(self.values, self.data_type)

    def code_sql(self) -> str:
        """Return SQL for the value's zero-based index in the domain, or -1 if it is null or undeclared."""
        if len(self.values) > _MAX_LISTED_VALUES:
            return self._hashed_code_sql()
        # Unlike array_position, CASE generates no loop. The JVM is slow to compile methods with many loops.
        cases = " ".join(
            f"WHEN {literal(value)} THEN {code}"
            for code, value in enumerate(self.values)
        )
        return f"CASE {self.value_sql()} {cases} ELSE -1 END" if cases else "-1"

    def is_declared_sql(self) -> str:
        """Return a SQL predicate that checks whether the value is in the domain. It never evaluates to null."""
        return f"({self.code_sql()} >= 0)"

    def _hashed_code_sql(self) -> str:
        # Spark map lookups are linear scans, so build the hash table as an array of small maps.
        buckets = [{} for _ in range(len(self.values) // 2)]
        for code, text in enumerate(self.texts):
            buckets[zlib.crc32(text.encode()) % len(buckets)][text] = code
        bucket = f"{constant(buckets, 'ARRAY<MAP<STRING, INT>>')}[int(crc32({as_text(self.name)}) % {len(buckets)})]"
        return f"coalesce(try_element_at({bucket}, {as_text(self.name)}), -1)"


@dataclass(frozen=True)
class Task:
    """Input attributes and the target to predict. Ties between splits are broken in attribute order."""

    attributes: tuple[Attribute, ...]
    target: Attribute

    def __post_init__(self) -> None:
        if not self.attributes or len(set(self.columns)) != len(self.columns):
            raise ValueError(
                "a task needs at least one attribute, and distinct names for all its columns"
            )

    @property
    def names(self) -> list[str]:
        """The attribute names, in order."""
        return [attribute.name for attribute in self.attributes]

    @property
    def columns(self) -> list[str]:
        """The attribute names followed by the target name."""
        return [*self.names, self.target.name]

    @property
    def n_cells(self) -> int:
        """The number of possible combinations of attribute values."""
        return math.prod(len(attribute.values) for attribute in self.attributes)

    def codes_sql(self) -> str:
        """Return SQL for the array of a row's encoded attribute values."""
        return array(attribute.code_sql() for attribute in self.attributes)
