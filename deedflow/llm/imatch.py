"""Document fingerprints by I-Match over several randomised lexicons.

A lexicon holds the terms whose document frequency lies in a band: neither so common that
they say nothing nor so rare that one typo adds one. The distinct lexicon terms of a text are
sorted and hashed, once for each of several random subsets of the lexicon. Small subsets
hold few terms of a text, so an edit changes only some of the hashes, and the share of equal
hashes tells how alike two texts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.words import words

SALTS = 8
#: Each subset keeps one in this many of the lexicon's terms; every salt has one of each size.
SHARES = (8, 32, 128, 512)
DIGITS = 4
EMPTY = "-" * DIGITS
SLOTS = 1 << 21


def _terms(text: Column) -> Column:
    """Distinct lower-case words as 64-bit hashes, sorted; NULL counts as empty."""
    return F.array_sort(F.array_distinct(F.transform(words(text), lambda w: F.xxhash64(w))))


def _one_in(share: int, salt: int):
    return lambda term: F.pmod(F.xxhash64(term, F.lit(salt)), F.lit(share)) == 0


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS))


def build_lexicon(docs: DataFrame, text_col: str = "text", lowest: float = 0.002, highest: float = 0.2) -> list[int]:
    """The lexicon as a set of bits, 64 to a number: terms in at least ``lowest`` and at most ``highest`` of all rows.

    Terms are counted by one of two million slots that their hash gives. Now and then a rare
    term shares the slot of a frequent one and counts as known, in every text alike. So the
    lexicon has a fixed size, whatever the corpus, and every task can hold it.
    """
    slots = docs.select(F.explode(F.array_distinct(F.transform(_terms(F.col(text_col)), _slot))).alias("slot"))
    total = docs.count()
    known = slots.groupBy("slot").count().where(F.col("count").between(lowest * total, highest * total))
    numbers = known.groupBy(F.shiftright("slot", 6).cast("int").alias("number")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("bits"))
    lexicon = [0] * (SLOTS // 64)
    for row in numbers.collect():
        lexicon[row["number"]] = row["bits"]
    return lexicon


def with_fingerprint(docs: DataFrame, lexicon: list[int], text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column as column ``name``.

    Equal texts have equal fingerprints. A text without lexicon terms (NULL and empty ones
    too) is hashed by all its terms instead. Every row is hashed on its own, so nothing is
    shuffled.
    """
    # A step per subset size: each array is then computed once and read by the next step.
    # One text that Spark turns into an array while it plans, rather than an expression per number.
    bits = F.split(F.lit(",".join(map(str, lexicon))), ",").cast("array<long>")
    known = lambda term: F.getbit(F.get(bits, F.shiftright(_slot(term), 6).cast("int")), (_slot(term) % 64).cast("int")) == 1
    steps = docs.select("*", _terms(F.col(text_col)).alias("_all")).select("*", F.filter("_all", known).alias("_terms"))
    names, wider = [f"_{salt}_{share}" for share in SHARES for salt in range(SALTS)], ["_terms"] * SALTS
    for share in SHARES:
        subsets = [f"_{salt}_{share}" for salt in range(SALTS)]
        steps = steps.select("*", *(F.filter(w, _one_in(share, salt)).alias(n) for salt, (w, n) in enumerate(zip(wider, subsets))))
        wider = subsets
    digit = lambda terms: F.when(F.size(terms) == 0, EMPTY).otherwise(
        F.lower(F.right(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), F.lit(DIGITS))))
    whole = F.when(F.size("_terms") == 0, F.lower(F.lpad(F.hex(F.xxhash64("_all")), 16, "0"))).otherwise(F.lit("0" * 16))
    return steps.select(*(F.col(f"`{c}`") for c in docs.columns if c != name), F.concat(whole, *map(digit, names)).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes, of those that either text has; 1 for equal fingerprints."""
    parts = [(F.substring(a, i, DIGITS), F.substring(b, i, DIGITS)) for i in range(17, 17 + DIGITS * SALTS * len(SHARES), DIGITS)]
    total = lambda flags: reduce(lambda x, y: x + y, (f.cast("int") for f in flags))
    same = total((x == y) & (x != EMPTY) for x, y in parts)
    either = total((x != EMPTY) | (y != EMPTY) for x, y in parts)
    return F.when(a == b, F.lit(1.0)).when(either == 0, F.lit(0.0)).otherwise(same / either)
