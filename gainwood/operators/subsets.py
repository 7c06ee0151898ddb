"""Write and read the branches of a split as table partitions."""

from pyspark.sql import DataFrame

from gainwood.functions.sql import literal
from gainwood.sources.versioned import VersionedTable


def write_subsets(df: DataFrame, attribute: str, table: VersionedTable) -> DataFrame:
    """Write one ``branch_value=...`` partition per attribute value, omitting the attribute from the data files.

    All partitions are written in one pass without a shuffle. Returns the stored table, including ``branch_value``.
    """
    return table.publish(
        df.withColumnRenamed(attribute, "branch_value"), partition_by=["branch_value"]
    )


def read_subset(table: VersionedTable, value: bool | int | str) -> DataFrame:
    """Read one subset using partition pruning. The result is empty if no row had the given value."""
    return (
        table.read()
        .filter(f"string(branch_value) = string({literal(value)})")
        .drop("branch_value")
    )
