"""String helpers that handle all Unicode whitespace; Spark's ``trim`` removes only the space character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind keeps matching linear-time on long runs of interior whitespace.
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def fold_name(name: Column) -> Column:
    """Normalize ``name`` by uppercasing it, collapsing whitespace to single spaces and trimming."""
    return trim(regexp_replace(upper(name), r"(?U)\s+", " "))
