"""Guards and transforms for floating-point columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def non_negative_sql(expr: str) -> str:
    """Build SQL that casts `expr` to double, mapping null, negative and non-finite values to 0."""
    return f"if(({expr}) > 0 AND ({expr}) < double('inf'), double({expr}), 0D)"


def log1p_sql(expr: str) -> str:
    """Return ln(1 + `non_negative_sql(expr)`) as a SQL string, so it can be saved in a model."""
    return f"log1p({non_negative_sql(expr)})"


def holds(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return coalesce(condition, lit(False))
