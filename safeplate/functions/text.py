"""Text helpers that reproduce the feeds' string conventions with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row however often ``use`` names it.

    The value is handed over as the element of an array.  So Spark can't put its expression in place of each mention,
    not even where it moves the result into a filter, and the generated code stays small enough to be compiled.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Empty text is missing: ``''`` becomes null."""
    c = _c(col)
    return F.when(c != "", c)


def title_case(col: Column | str) -> Column:
    """Title-case: upper-case each letter that follows a non-letter, lower-case the rest."""
    chars = F.split(F.lower(_c(col)), "")
    previous = F.concat(F.array(F.lit(" ")), F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))))
    return F.array_join(
        F.zip_with(chars, previous,
                   lambda ch, prev: F.when(prev.rlike(r"^\p{L}$"), ch).otherwise(F.upper(ch))),
        "",
    )


def strip_control_chars(col: Column | str) -> Column:
    """Remove code points 0-31 except tab, line feed and carriage return; null stays null."""
    return F.regexp_replace(_c(col), r"[\x00-\x08\x0B\x0C\x0E-\x1F]", "")


def first_json_label(col: Column | str) -> Column:
    """A label that holds a JSON array written as text counts as its first element; any other text stays."""
    c = _c(col)
    is_array = F.trim(c).startswith("[") & F.get_json_object(c, "$").isNotNull()
    return F.when(is_array, F.try_element_at(F.from_json(c, "array<string>"), F.lit(1))).otherwise(c)
