"""Licence statements in documents, found by a trained classifier of stretches of text.

Every paragraph is read in overlapping stretches of ``STRETCH`` words. A logistic regression
over hashed words and word pairs tells licence families apart. It is trained on licence texts,
on notices and SPDX tags, alone and amid ordinary words, on notices of made-up licences for the
class ``unknown``, and on ordinary stretches from the corpus for the class ``none``. A family is
reported where its probability passes a bound calibrated on held-out notices and the stretch
holds most words of one of its names or a dozen word pairs of its text; a notice that fails
either is ``unknown``.
"""

from __future__ import annotations

from itertools import product
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.words import words

#: Names by which notices refer to each licence family.
FAMILIES = {
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license"],
    "BSD": ["BSD 3-Clause License", "BSD license", "2-clause BSD license"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 public domain dedication", "Creative Commons Zero license"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License", "EPL 2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License", "GPL v3"],
    "ISC": ["ISC License", "ISC license terms"],
    "LGPL": ["GNU Lesser General Public License, version 3", "LGPL v2.1"],
    "MIT": ["MIT License", "MIT license terms"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: Names of licences that do not exist, to show the classifier what it does not know.
UNLISTED = ["Foobar Public License", "Example Source License, version 1", "Acme Community License 2.0", "Internal Use License",
            "Sample Data License v2", "Company Proprietary License"]
#: How notices begin; a name may also stand alone.
OPENINGS = ["", "Licensed under the", "Released under the", "Licensed under", "This work is licensed under the", "This file is available under",
            "Distributed under the terms of the", "This program is free software under the", "Published under a"]
#: SPDX identifiers of each family.
TAGS = {
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "Apache-2.0": ["Apache-2.0"], "BSD": ["BSD-3-Clause", "BSD-2-Clause"],
    "BSL-1.0": ["BSL-1.0"], "CC-BY": ["CC-BY-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"], "CC-BY-NC-ND": ["CC-BY-NC-ND-4.0"],
    "CC-BY-NC-SA": ["CC-BY-NC-SA-4.0"], "CC-BY-ND": ["CC-BY-ND-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC0-1.0": ["CC0-1.0"],
    "EPL-2.0": ["EPL-2.0", "EPL-1.0"], "GPL": ["GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0-only", "GPL-2.0-or-later"],
    "ISC": ["ISC"], "LGPL": ["LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later"], "MIT": ["MIT"],
    "MPL-2.0": ["MPL-2.0"], "Unlicense": ["Unlicense"],
}
#: Everyday talk of licences, which is no notice.
EVERYDAY = [
    "The owner applied for a liquor license last spring.", "You need a driving license to rent a car.", "Her pilot license was renewed.",
    "The city suspended his taxi license for a month.", "They picked up their marriage license at the town hall.",
    "A fishing license costs ten dollars a year.", "The camera reads the license plate of every car.", "The board may revoke a medical license.",
    "That film takes some artistic license with history.", "Enter your license key to start the program.", "License fees rose by four percent.",
    "The company holds a broadcasting licence.", "Dog owners must buy a licence.", "The bank lost its licence to trade.",
    "He was asked to show his license and registration.", "A new business license is due in March."]
#: Text with one of these may be a notice and is not learned as ordinary.
MENTIONS = "licen|public domain|unencumbered|copyright|permission|redistribut|warrant|cc0|cc.by|creative commons|gpl|\\bmpl\\b|\\bepl\\b"
TEXTS = Path(__file__).with_name("licence_texts")
NONE, UNKNOWN = "none", "unknown"
#: Words in a stretch, and from the start of one to the next; a notice of 16 words is whole in one.
STRETCH, STEP = 48, 32


def _bare(text: Column) -> Column:
    """Words without punctuation at their ends."""
    return F.transform(words(text), lambda w: F.btrim(w, F.lit(".,;:()'\"")))


def _with_pairs(found: Column) -> Column:
    """Words and pairs of neighbours."""
    following = F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0)))
    return F.concat(found, F.array_compact(F.zip_with(found, following, lambda a, b: F.concat(a, F.lit(" "), b))))


def _stretches(text: Column) -> Column:
    """The terms of every stretch. The words are bound to a lambda variable, so that they are computed once."""
    def cut(found: Column) -> Column:
        last = F.greatest(F.ceil((F.size(found) - STRETCH) / STEP), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: _with_pairs(F.slice(found, i * STEP + 1, STRETCH)))

    return F.element_at(F.transform(F.array(_bare(text)), cut), 1)


def _passages(size: int) -> list[tuple[str, str]]:
    """Family and words of each stretch of ``size`` words of the licence texts, half overlapping."""
    texts = {f: (TEXTS / f"{f}.txt").read_text().split() for f in FAMILIES if (TEXTS / f"{f}.txt").exists()}
    return [(f, " ".join(t[i:i + size])) for f, t in texts.items() for i in range(0, len(t) - size // 2, size // 2)]


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``paragraph`` (from 0) and ``text`` of every paragraph, a line of text that is not blank."""
    lines = F.split(F.col(text_col).cast("string"), "\n", -1)
    return docs.select(F.col(id_col).alias("id"), F.posexplode(lines).alias("paragraph", "text")).filter(F.trim("text") != "")


class LicenceClassifier:
    """The fitted regression, its hashing and the calibrated bound."""

    def __init__(self, ordinary: DataFrame, most: int = 3000, slots: int = 1 << 14):
        """``ordinary`` has a column ``text``; ``most`` rows without licence words are used, chosen by their hash."""
        spark = ordinary.sparkSession
        self.labels = [NONE, UNKNOWN, *FAMILIES]
        named = [(UNKNOWN, n) for n in UNLISTED] + [(f, n) for f, names in FAMILIES.items() for n in names]
        plain = [" ".join(r["text"].split()[:STRETCH]) for r in ordinary.filter(
            ~F.lower("text").rlike(MENTIONS)).select(
            F.substring("text", 1, 600).alias("text")).orderBy(F.xxhash64("text"), "text").limit(most).collect()]
        notices = [(f"{o} {n}.".strip(), f, (i + j) % 4 == 0) for (i, o), (j, (f, n)) in product(enumerate(OPENINGS), enumerate(named))]
        notices += [(f"SPDX-License-Identifier: {t}", f, False) for f, tags in TAGS.items() for t in tags for _ in range(4)]
        amid = []
        for k, (notice, f, held) in enumerate(notices * 3 if plain else []):
            around = (plain[k * 7 % len(plain)] + " " + plain[k * 11 % len(plain)]).split()[:STRETCH - len(notice.split())]
            at = k * 13 % (len(around) + 1)
            amid.append((" ".join([*around[:at], notice, *around[at:]]), f, held))
        # Everyday sentences stand beside notices too, so that their words alone say nothing against one.
        amid += [(f"{EVERYDAY[k % len(EVERYDAY)]} {notice}", f, held) for k, (notice, f, held) in enumerate(notices * 2)]
        rows = [(t, self.labels.index(f), held, 10.0) for t, f, held in notices + amid]
        rows += [(t, self.labels.index(f), False, 3.0) for size in (12, STRETCH) for f, t in _passages(size)]
        rows += [(t, 0, False, 1.0) for t in plain] + [(t, 0, False, 10.0) for t in EVERYDAY]
        rows += [(f"{plain[k * 17 % len(plain)]} {t}", 0, False, 10.0) for k, t in enumerate(EVERYDAY * 4) if plain]
        known = spark.createDataFrame(rows, "text string, label int, held boolean, weight double")
        self.hashing = HashingTF(numFeatures=slots, binary=True, inputCol="terms", outputCol="features")
        rows = self.hashing.transform(known.withColumn("terms", _with_pairs(_bare(F.col("text"))))).cache()
        self.model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(rows.filter("not held"))
        sure = self._scored(rows.filter("held and label > 1"))
        # The bound lets 95 of 100 held-out notices of known families pass.
        self.bound = min(0.9, sure.filter("best = label").agg(F.percentile_approx("p", 0.05, 10000)).first()[0] or 0.5)
        rows.unpersist()

    def _scored(self, rows: DataFrame) -> DataFrame:
        p = vector_to_array("probability")
        return self.model.transform(rows).withColumn("p", F.array_max(p)).withColumn("p_notice", 1 - p[0]).withColumn("best", F.col("prediction").cast("int"))

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``text``) that hold a licence notice, with ``family``, ``probability`` and ``template_share``."""
        templates = F.create_map(*(x for f, names in FAMILIES.items() for x in (
            F.lit(f), F.array(*(F.array(*map(F.lit, n.lower().replace(",", "").split())) for n in names)))))
        passages: dict[str, set[str]] = {}
        for f, t in _passages(STRETCH):
            w = [x.strip(".,;:()'\"") for x in t.lower().split()]
            passages.setdefault(f, set()).update(f"{a} {b}" for a, b in zip(w, w[1:]))
        texts = F.create_map(*(x for f, pairs in passages.items() for x in (F.lit(f), F.split(F.lit("\n".join(sorted(pairs))), "\n"))))

        cut = rows.select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("nr"))
        cut = cut.select("row", "nr", F.posexplode(_stretches(F.col("row.text"))).alias("at", "terms"))
        scored = self._scored(self.hashing.transform(cut)).filter("best > 0")
        guess = F.element_at(F.array(*map(F.lit, self.labels)), F.col("best") + 1)
        named = F.array_max(F.transform(F.element_at(templates, F.col("guess")), lambda t: F.size(
            F.array_intersect(t, F.col("terms"))) / F.size(F.array_distinct(t))))
        tagged = F.exists("terms", lambda t: t.startswith("spdx-license-identifier ")).cast("double")
        pairs = F.size(F.array_intersect(F.element_at(texts, F.col("guess")), F.col("terms")))
        copied = F.least(F.lit(1.0), pairs / F.greatest(F.lit(4), F.least(F.lit(12), F.floor(F.size("terms") / 2))))
        share = F.greatest(F.coalesce(named, F.lit(0.0)), F.coalesce(copied, F.lit(0.0)), tagged)
        checked = scored.withColumn("guess", guess).withColumn("template_share", share)
        family = F.when((F.col("guess") != UNKNOWN) & (F.col("p") >= self.bound) & (F.col("template_share") >= 0.8), F.col("guess")).otherwise(UNKNOWN)
        # A notice of no known family must speak of a licence and surely be a notice.
        notices = checked.withColumn("family", family).filter(
            (F.col("family") != UNKNOWN) | (F.col("p_notice") >= self.bound) & F.exists("terms", lambda t: t.rlike("licen[sc]e")))
        found = notices.groupBy("nr").agg(F.first("row").alias("row"), F.collect_list(F.struct("family", "p", "template_share", "at")).alias("found"))
        # The cut end of a notice that the neighbouring stretch holds in full is no notice of its own.
        whole = F.filter("found", lambda x: (x["family"] != UNKNOWN) | ~F.exists(
            "found", lambda k: (k["family"] != UNKNOWN) & (F.abs(k["at"] - x["at"]) <= 1)))
        return found.select("nr", "row", F.explode(whole).alias("x")).groupBy("nr", "x.family").agg(
            F.first("row").alias("row"), F.max(F.struct("x.p", "x.template_share")).alias("x")).select(
            *(F.col("row")[c].alias(c) for c in rows.columns), "family", F.col("x.p").alias("probability"), "x.template_share")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``paragraph``, ``text``, ``family``, ``probability`` and ``template_share`` per paragraph and family.

    NULL and empty texts have no paragraphs. Repeated rows give repeated notices. Other
    columns are not read. An empty table gives no rows.
    """
    rows = paragraphs(docs, id_col, text_col)
    return LicenceClassifier(rows).classify(rows).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
