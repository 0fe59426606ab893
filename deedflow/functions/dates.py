"""Deal-date parsing for the export's mixed date layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: (whole-text pattern, Spark datetime format). The pattern pins the
# digit counts so near misses such as 2020-3-4 never parse.
DATE_LAYOUTS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]


def parse_deal_date(text: Column, layouts=DATE_LAYOUTS) -> Column:
    """Parse the untrimmed text with the first matching layout; impossible dates give NULL."""
    expr = None
    for pattern, fmt in layouts:
        parsed = F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        expr = parsed if expr is None else F.coalesce(expr, parsed)
    return expr
