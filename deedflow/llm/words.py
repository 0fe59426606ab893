"""Words of a text as a column expression that Spark can evaluate without regular expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for NULL or blank text.

    Each kind of white space is replaced by a blank first, because splitting at one fixed
    character is several times faster than splitting at a pattern.
    """
    plain = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", plain)
    return F.array_remove(F.split(plain, " "), "")
