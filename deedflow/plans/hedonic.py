"""Price index of like for like: quarter effects once differences in what was sold are taken out.

The logarithm of the price per square metre is fitted by least squares on the size and one effect per
value of every attribute. Spark adds up the products of all pairs of terms; what comes to the
driver is one number per pair of values that occur together, so it follows the number of areas,
projects and other values, not the number of deals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.plans import market

ATTRIBUTES = ["area_name", "master_project", "property_type", "property_sub_type", "reg_type", "procedure_group",
              "bedrooms", "has_parking", "is_penthouse"]
#: Share of the largest eigenvalue below which a direction counts as not determined by the rows.
TOLERANCE = 1e-11
_RESULT = "sale_year int, sale_quarter int, transactions long, price_index double, mean_price_index double"


def sums_of_products(rows: DataFrame, terms: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Sum over all rows of the product of each two terms that meet in a row, each pair once.

    ``terms`` gives for each name the value that the term belongs to (as text, NULL being a value of
    its own) and its size in the row.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"), size.cast("double").alias("size"))
                       for name, (value, size) in terms.items()])
    one = rows.select(listed.alias("terms")).select("terms", F.posexplode("terms").alias("i", "a"))
    two = one.select("a", F.explode(F.slice("terms", F.col("i") + 1, len(terms))).alias("b"))
    return two.groupBy(F.col("a.name").alias("name"), F.col("a.value").alias("value"), F.col("b.name").alias("other_name"),
                       F.col("b.value").alias("other_value")).agg(F.sum(F.col("a.size") * F.col("b.size")).alias("total"))


def effect_differences(sums: list, outcome: str, column: str, first: str) -> dict[str, float | None]:
    """Least-squares effect of each value of ``column`` less that of ``first``; None where the rows leave it open.

    ``sums`` are the collected rows of ``sums_of_products``, ``outcome`` the name of the fitted term.
    """
    terms = sorted({(r["name"], r["value"]) for r in sums if r["name"] != outcome}, key=str)
    place = {term: i for i, term in enumerate(terms)}
    products, target = np.zeros((len(terms), len(terms))), np.zeros(len(terms))
    for name, value, other, other_value, total in sums:
        if name == other == outcome:
            continue
        if outcome in (name, other):
            target[place[(other, other_value) if name == outcome else (name, value)]] = total
        else:
            i, j = place[name, value], place[other, other_value]
            products[i, j] = products[j, i] = total
    # Terms on one scale, so that rare values are not taken for undetermined ones.
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    sizes, directions = np.linalg.eigh(products / np.outer(scale, scale))
    sure = sizes > TOLERANCE * sizes[-1]
    effects = directions[:, sure] @ ((directions[:, sure].T @ (target / scale)) / sizes[sure]) / scale
    found = {}
    for term in (t for t in terms if t[0] == column):
        contrast = np.zeros(len(terms))
        contrast[place[term]] += 1
        contrast[place[column, first]] -= 1
        contrast /= scale
        open_part = np.linalg.norm(directions[:, ~sure].T @ contrast)
        settled = open_part <= 1e-6 * np.linalg.norm(contrast)
        found[term[1]] = float(effects[place[term]] - effects[place[column, first]]) if settled else None
    return found


def like_for_like_index(kept: DataFrame) -> DataFrame:
    """Quarterly index of ``label`` (100 in the first quarter), adjusted for attributes and plain.

    ``price_index`` is NULL for a quarter whose deals have nothing in common with the first quarter's
    that would let the two be compared. Repeated rows count separately; no rows give no index.
    """
    size, price = F.ln("procedure_area"), F.ln("label")
    quarter = F.col("sale_year") * 4 + F.col("sale_quarter") - 1
    quarters = kept.groupBy("sale_year", "sale_quarter").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean"), F.sum(size).alias("size"), F.sum(price).alias("price")).orderBy(
        "sale_year", "sale_quarter").collect()
    if not quarters:
        return kept.sparkSession.createDataFrame([], _RESULT)
    n = sum(q["n"] for q in quarters)
    # Both are taken from their means, which changes no effect and keeps the sums exact.
    mean_size, mean_price = (sum(q[c] for q in quarters) / n for c in ("size", "price"))
    none, one = F.lit(None), F.lit(1.0)
    terms = {"price": (none, price - F.lit(mean_price)), "all": (none, one), "size": (none, size - F.lit(mean_size)), "quarter": (quarter, one)}
    terms |= {name: (F.col(name), one) for name in ATTRIBUTES}

    def number(q) -> str:
        return str(q["sale_year"] * 4 + q["sale_quarter"] - 1)

    effects = effect_differences(sums_of_products(kept, terms).collect(), "price", "quarter", number(quarters[0]))
    rows = [(q["sale_year"], q["sale_quarter"], q["n"],
             None if effects[number(q)] is None else float(100 * np.exp(effects[number(q)])),
             100 * q["mean"] / quarters[0]["mean"]) for q in quarters]
    return kept.sparkSession.createDataFrame(rows, _RESULT)


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How residential prices moved from quarter to quarter for comparable homes."""
    return like_for_like_index(market.kept_rows(spark, data_dir))
