"""String expressions."""

from pyspark.sql import Column, functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII file, group, record and unit separators.  Spark's trim() removes
# spaces only.
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_pattern() -> str:
    return _EDGE_SPACE
