"""Count the rows of multiple tables in a single Spark job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from claimlake.operators.joins import union_by_name


def row_counts(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``by`` group found in any table, with a count column named per table."""
    tagged_df = union_by_name(
        df.select(*by, lit(name).alias("_table")) for name, df in tables.items()
    )
    count_aggs = (count_if(col("_table") == name).alias(name) for name in tables)
    return tagged_df.groupBy(*by).agg(*count_aggs)


def row_counts_long(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_counts`` in long format: ``by``, ``table_name`` and ``row_count``."""
    return row_counts(tables, by).unpivot(
        list(by), list(tables), "table_name", "row_count"
    )
