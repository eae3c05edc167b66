"""Splitting packed handset model names into single names.

A ``model_name`` may pack several names: ``K1,K2,,K3``, ``BASE (A1, B2)``,
``Z9,BASE X (C3,D4)``.  Commas outside parentheses separate names; a name that
ends with a parenthesised list stands for one name per item of the list.
Everything is built from Spark's array and text functions, so no Python runs
per row.
"""

from pyspark.sql import Column, functions as F

from .strings import strip_pattern


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, strip_pattern(), "")


def _outer_parts(text: Column) -> Column:
    """The text between commas that lie outside parentheses.

    Pieces between any two commas are read from the left and held together
    until every parenthesis opened in them is closed.  If one never is, the
    pieces after it stay apart.
    """
    none = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("held"))

    def read(state: Column, piece: Column) -> Column:
        joined = F.concat_ws(",", state["held"], piece)
        opened = F.length(F.regexp_replace(joined, "[^(]", ""))
        closed = F.length(F.regexp_replace(joined, "[^)]", ""))
        return F.when(opened > closed, F.struct(state["done"].alias("done"), joined.alias("held"))).otherwise(
            F.struct(F.array_append(state["done"], joined).alias("done"), F.lit(None).cast("string").alias("held"))
        )

    def close(state: Column) -> Column:
        return F.when(state["held"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.split(state["held"], ",", -1)))

    return F.aggregate(F.split(text, ",", -1), none, read, close)


def _names(part: Column) -> Column:
    """``BASE (A,B)`` as ``BASE A`` and ``BASE B``; any other part as it is."""
    listed = F.substring_index(part, "(", -1)
    base = _strip(F.left(part, F.length(part) - F.length(listed) - 1))
    items = F.split(F.left(listed, F.length(listed) - 1), ",", -1)
    packed = F.endswith(part, F.lit(")")) & F.contains(part, F.lit("("))
    return F.when(packed, F.transform(items, lambda item: F.concat(base, F.lit(" "), _strip(item)))).otherwise(F.array(part))


def split_model_names(model_name: Column) -> Column:
    """Array of single model names; NULL input gives ``[NULL]``, blank input ``[]``."""
    parts = F.filter(F.transform(_outer_parts(model_name), _strip), lambda part: part != "")
    return F.when(model_name.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.flatten(F.transform(parts, _names)))
