"""Secrets in texts: known forms, and strings near words like "password" that do not compress.

Keys and passwords are random, so they add almost all of their characters to a compressed
text, while names and words are mostly known from their surroundings or from the corpus. The
novelty of a string is the number of bits per character that zstandard needs for it beyond its
surroundings, when it has been primed with the identifiers most common in all texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.words import words

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words that tell of a secret close by, and what may be one: letters and digits mixed.
SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|authori[sz]ation|bearer", re.A | re.I)
CANDIDATE = re.compile(r"[A-Za-z0-9+_=~!#$%^&*-]{12,}")
_MIXED = re.compile(r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]")
_WORDS = ("pass", "secret", "token", "api", "pwd", "key", "credential", "authori", "bearer")

#: Words that identifiers, paths and messages about secrets are commonly made of.
COMMON = """
access account action address admin application argument array authentication authorization backup base before between
bucket buffer build button cache change character check class client cloud code column command config connect container
content context control count create current customer data database date default delete deploy description develop
device directory document domain download email enable encoding encrypt endpoint engine environment error event example
expire export external factory false field file filter format function gateway generate global group handler hash header
host identifier image import index information input instance integer interface internal invalid item key language
length level library limit list local location login machine manager master maximum memory message method middleware
minimum model module monitor name network number object operation option order output package page parameter parser
partition password path pattern payment permission plugin policy port prefix private process product production profile
project property protocol provider proxy public query queue read record refresh region register release remote report
request required reset resource response result return role route rotate sample schema score script search secret section
security select sequence server service session setting simple size source staging standard start state status storage
stream string submit subscription support system table template test thread timeout timestamp token transaction transfer
type update upload user valid value variable vault vector verify version view warning web window worker write
""".split()
DICTIONARY_BYTES = 1 << 16
#: Characters after a sensitive word in which candidates are looked for, and those of context on either side of one.
REACH, CONTEXT = 60, 200
LEAST_NOVELTY = 5.5


def identifier_dictionary(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_BYTES) -> bytes:
    """The words of 4 to 40 letters that occur most often in all texts, the commonest last, then ``COMMON``.

    Only words that occur once in 100 texts or oftener are looked at; where texts hold N words on
    average, there are at most 100 N of them. The dictionary has at most ``size`` bytes, as a
    compressor can use only so many. Near the end of a dictionary words are cheapest to refer to. Ties are in alphabetical order.
    """
    found = docs.select(F.explode(words(F.col(text_col))).alias("word")).filter(F.length("word").between(4, 40))
    top = found.groupBy("word").count().where(F.col("count") * 100 >= docs.count()).collect()
    common = " ".join(COMMON).encode()
    out, left = [], size - len(common)
    for _, word in sorted((-row["count"], row["word"].encode()) for row in top):
        left -= len(word) + 1
        if left < 0:
            break
        out.append(word)
    return b" ".join([*reversed(out), common])


@cache
def _compressor(dictionary: bytes):
    import zstandard

    primer = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=4 * CONTEXT, dict_size=len(dictionary), write_content_size=0, write_dict_id=0)
    return zstandard.ZstdCompressor(dict_data=primer, compression_params=settings) if dictionary else (
        zstandard.ZstdCompressor(compression_params=settings))


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Bits per character that ``text[start:end]`` adds to the compressed text around it."""
    size = lambda part: len(_compressor(dictionary).compress(part.encode()))
    around = text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT]
    return 8 * (size(around + text[start:end]) - size(around)) / (end - start)


def secrets_in(text: str, dictionary: bytes, least: float = LEAST_NOVELTY) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, novelty)`` of all secrets in ``text``, by start, then kind."""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(map(lower.__contains__, _WORDS)):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [("novel", *span) for span in _strings_after_words(text, spans) if novelty(text, *span, dictionary) >= least]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(*s, novelty(text, s[1], s[2], dictionary)) for s in spans]


def _strings_after_words(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The first possible secret after each sensitive word, unless it overlaps what is known already."""
    starts = sorted((a, b) for _, a, b in known)
    ends = list(accumulate((b for _, b in starts), max))
    found = {}
    for word in SENSITIVE.finditer(text):
        at = word.end()
        while near := CANDIDATE.search(text, at, word.end() + REACH):
            start, at = CANDIDATE.match(text, near.start()).span()
            if _MIXED.search(text, start, at):
                before = bisect_left(starts, (at,))
                if not before or ends[before - 1] <= start:
                    found[start] = at
                break
    return list(found.items())


def find_secrets(docs: DataFrame, dictionary: bytes, id_col: str = "doc_id", text_col: str = "text",
                 least_novelty: float = LEAST_NOVELTY) -> DataFrame:
    """``id_col`` and ``secrets`` (kind, start, end in characters, novelty) for every row of ``docs``.

    Always reported are values of 12 characters or more assigned to a password, secret, token or
    API key (``assign``), access key ids (``access``) and hexadecimal strings of 16 digits or more
    (``hex``). ``novel`` are other strings of letters and digits: the first after a
    sensitive word, if it needs at least ``least_novelty`` bits per character. NULL counts as empty; texts without secrets have an
    empty list. Repeated rows stay repeated; other columns are not read.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,novelty:double>>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end", "novelty"), s)) for s in secrets_in(t or "", dictionary, least_novelty)]
                             for t in batch])

    return docs.select(F.col(id_col), search(F.col(text_col).cast("string")).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each known form, and where all of them are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, identifier_dictionary(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(F.encode(written(known), "UTF-8"), 256).alias("base_sha256"), written("secrets").alias("spans"))
