"""Label codes: diagnosis text to class numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnosis codes and their classes: malignant is the positive class.
DIAGNOSIS_CODES = {"M": 1, "B": 0}


def encode_label_map(col: Column | str, mapping: dict[str, int] | None = None) -> Column:
    """Exact lookup: mapped codes become their class, every other value becomes NULL."""
    mapping = DIAGNOSIS_CODES if mapping is None else mapping
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, value in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def encode_label_replace(col: Column | str, mapping: dict[str, int] | None = None) -> Column:
    """Exact replacement on strings: mapped codes become their class as text, others pass through."""
    mapping = DIAGNOSIS_CODES if mapping is None else mapping
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, value in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(str(value))) if expr is None else expr.when(cond, F.lit(str(value)))
    return expr.otherwise(c)


def suggested_code(col: Column | str, mapping: dict[str, int] | None = None) -> Column:
    """The trimmed, upper-cased value when that is a known code, else NULL."""
    mapping = DIAGNOSIS_CODES if mapping is None else mapping
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.upper(F.trim(c))
    return F.when(cleaned.isin(*mapping.keys()), cleaned)
