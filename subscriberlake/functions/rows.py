"""Row-level counts over several columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def non_null_count(columns: list[str]) -> Column:
    """Number of the given columns that are not NULL."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])


def missing_count(df: DataFrame, columns: list[str], missing_text: str = "Null") -> Column:
    """Number of the given columns that are NULL or, for text columns, equal to ``missing_text``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    terms = []
    for c in columns:
        term = F.col(c).isNull()
        if isinstance(types[c], T.StringType):
            term = term | (F.col(c) == F.lit(missing_text))
        terms.append(F.coalesce(term, F.lit(False)).cast("int"))
    return reduce(lambda a, b: a + b, terms)


def is_missing(col: Column, missing_text: str = "Null") -> Column:
    """NULL or the given placeholder text."""
    return col.isNull() | (col == F.lit(missing_text))
