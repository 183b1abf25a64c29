"""Column expressions used across jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudscope.schema import VERDICT_FRAUD, VERDICT_OK


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A NaN double becomes NULL, so that averages skip it."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; 0 when the denominator is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(col_or_name(num).cast("double"), col_or_name(den)), F.lit(0.0))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the denominator is 0."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den))


def flag(c: Column | str) -> Column:
    """Boolean to 0/1 int, NULL stays NULL."""
    return col_or_name(c).cast("int")


def verdict_text(prediction: Column | str) -> Column:
    """Class 1 is reported as fraudulent, anything else as not fraudulent."""
    return F.when(col_or_name(prediction) == 1, F.lit(VERDICT_FRAUD)).otherwise(F.lit(VERDICT_OK))


def is_blank(text: Column | str) -> Column:
    """True when a line is empty after trimming white space on both sides."""
    return F.length(trim_space(text)) == 0


def trim_space(text: Column | str) -> Column:
    """Trims ASCII white space (space, tab, CR, LF, FF, VT) from both ends."""
    return F.regexp_replace(col_or_name(text), r"^[\s]+|[\s]+$", "")
