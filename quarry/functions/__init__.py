"""Column expressions shared by the jobs (all JVM-side, codegen-friendly)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(one_row: DataFrame) -> Column:
    """A one-row DataFrame as a struct-valued scalar subquery.

    Spark computes the subquery once, before the main query, and uses its value
    as a constant; fields are read with ``col["name"]``.  This attaches
    aggregate statistics to every row without a join."""
    return one_row.select(F.struct(*one_row.columns)).scalar()
