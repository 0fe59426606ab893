"""Text rules of the registry: procedure groups, usage flags, room descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Procedure-name keyword rules: (substrings, group), tried in this order on the
# lower-cased name; the first rule with a matching substring decides.
PROCEDURE_RULES = [
    (("sell", "sale"), "Sales"),
    (("mortgage",), "Mortgage"),
    (("grant",), "Grants"),
    (("lease",), "Lease-to-Own"),
]
PROCEDURE_DEFAULT = "Other"

# Usage keywords, one 0/1 flag each, tested on trimmed lower-cased usage text.
USAGE_FLAGS = [
    ("is_residential", "residential"),
    ("is_commercial", "commercial"),
    ("is_industrial", "industrial"),
    ("is_hospitality", "hospitality"),
    ("is_storage", "storage"),
    ("is_agricultural", "agricultural"),
]
# is_other_usage: the text contains this keyword, or none of the core flags is set.
OTHER_USAGE_KEYWORD = "other"
CORE_USAGE_FLAGS = ["is_residential", "is_commercial", "is_industrial"]

# Room descriptions compared after trimming and upper-casing.
STUDIO_TEXT = "STUDIO"
SINGLE_ROOM_TEXT = "SINGLE ROOM"
PENTHOUSE_TEXT = "PENTHOUSE"
BEDROOM_PATTERN = r"([0-9]+)\s*B/R"

# Fills for descriptive columns that are often NULL.
DEFAULT_FILLS = {
    "property_sub_type": "Other",
    "master_project": "Standalone",
    "nearest_landmark": "No Landmark",
    "nearest_metro": "No Metro Access",
    "nearest_mall": "No Major Mall",
}


def keyword_group(text: Column, rules=PROCEDURE_RULES, default: str = PROCEDURE_DEFAULT) -> Column:
    """First-match keyword grouping on lower-cased, untrimmed text; NULL gives the default."""
    lowered = F.lower(text)
    expr = None
    for words, group in rules:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def usage_flag_columns(text: Column, flags=USAGE_FLAGS, core=CORE_USAGE_FLAGS,
                       other_keyword: str = OTHER_USAGE_KEYWORD) -> dict[str, Column]:
    """The seven 0/1 usage flags of a usage text; NULL text gives NULL flags."""
    t = F.lower(F.trim(text))
    out = {name: t.contains(word).cast("int") for name, word in flags}
    none_core = None
    for name in core:
        c = t.contains(dict(flags)[name])
        none_core = c if none_core is None else (none_core | c)
    out["is_other_usage"] = (t.contains(other_keyword) | ~none_core).cast("int")
    return out


def bedrooms(rooms: Column) -> Column:
    """Bedroom count from a room description: studio 0, single room 1, else ``n B/R``."""
    s = F.upper(F.trim(rooms))
    digits = F.regexp_extract(s, BEDROOM_PATTERN, 1)
    return (
        F.when(s == STUDIO_TEXT, F.lit(0))
        .when(s == SINGLE_ROOM_TEXT, F.lit(1))
        .when(digits != "", digits.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def is_penthouse(rooms: Column) -> Column:
    """1 when the trimmed upper-cased description is exactly PENTHOUSE; NULL stays NULL."""
    return (F.upper(F.trim(rooms)) == PENTHOUSE_TEXT).cast("tinyint")
