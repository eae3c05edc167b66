"""Gender label repair.

Three rule sets exist:

* ``prefix_label`` - the reporting rule: lower-cased value starting with
  ``f`` is Female, with ``m`` Male, anything else (NULL included) is
  ``Not Available``.  No trimming.  A pure column expression.
* ``LIFECYCLE`` - fuzzy repair: the lower-cased, untrimmed value is scored
  against ``male`` and ``female`` by Jaro-Winkler; the best score at or above
  the threshold gives ``Male`` / ``Female``, anything else NULL.
* ``SYNONYMS`` - fuzzy repair against a synonym vocabulary after trimming;
  placeholders and unmatched values give ``other``.

Fuzzy rules are evaluated only on the distinct raw values (see
``operators.standardize``), in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf

from . import similarity
from .similarity import best_match

# The scorer runs in Python workers, which need not have this package
# installed: the UDF carries the code of this module and of the similarity
# module instead of a reference to them.
cloudpickle.register_pickle_by_value(similarity)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prefix_label(col: Column) -> Column:
    lowered = F.lower(col)
    return (
        F.when(lowered.startswith("f"), F.lit("Female"))
        .when(lowered.startswith("m"), F.lit("Male"))
        .otherwise(F.lit("Not Available"))
    )


@dataclass(frozen=True)
class FuzzyVocabulary:
    """Terms to score against, the label of each term, and how to prepare values."""

    terms: tuple[str, ...]
    labels: tuple[str, ...]
    threshold: float
    trim: bool = False
    default: str | None = None
    placeholders: frozenset[str] = field(default_factory=frozenset)

    def label(self, value: str | None) -> str | None:
        if value is None:
            return self.default
        prepared = value.strip() if self.trim else value
        prepared = prepared.lower()
        if prepared in self.placeholders:
            return self.default
        index, score = best_match(prepared, list(self.terms))
        if score >= self.threshold:
            return self.labels[index]
        return self.default

    def with_threshold(self, threshold: float) -> "FuzzyVocabulary":
        return FuzzyVocabulary(self.terms, self.labels, threshold, self.trim, self.default, self.placeholders)


# Lifecycle cleaning: the two canonical spellings, capitalised on a match.
LIFECYCLE = FuzzyVocabulary(terms=("male", "female"), labels=("Male", "Female"), threshold=0.75)

# Document cleaning: each label's synonyms, in the order they are tried, and
# the texts that mean "no value".
SYNONYMS = FuzzyVocabulary(
    terms=("male", "m", "female", "f"),
    labels=("male", "male", "female", "female"),
    threshold=0.85,
    trim=True,
    default="other",
    placeholders=frozenset({"", "null", "not available"}),
)


def fuzzy_label_udf(vocabulary: FuzzyVocabulary):
    """A pandas UDF mapping a string column to the vocabulary's labels."""

    @pandas_udf("string")
    def label(values: pd.Series) -> pd.Series:
        return values.map(lambda v: vocabulary.label(None if v is None or v is pd.NA else v))

    return label
