"""Model features: market means, target encodings, category indexes and one-hot blocks.

``MarketFeatures.fit`` learns every statistic from a set of labelled rows and
``MarketFeaturesModel.transform`` applies them to any rows (the same rows, a held-out
fold or incoming requests), so fitting on a training side only gives leakage-free
features. Statistics stay DataFrames joined on their keys; only the category lists, which
are as long as a feature row is wide, come to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.sources.workspace import store

NUMERIC_FEATURES = ["procedure_area", "bedrooms", "has_parking", "is_penthouse"]
MARKET_KEYS = ["area_name", "sale_year", "sale_quarter"]
ENCODED_COLUMNS = ["area_name", "master_project"]
ONE_HOT_COLUMNS = ["property_type", "property_sub_type", "reg_type", "procedure_group"]


def collect_categories(index: DataFrame, cols) -> dict[str, list[str]]:
    """Ordered non-NULL values per column from an index table.

    The values are the slots of every feature row, so the list that comes to the driver is
    as long as one row is wide.
    """
    rows = index.where(F.col("value").isNotNull()).orderBy("column_name", "category_index").collect()
    found = {c: [] for c in cols}
    for r in rows:
        found[r["column_name"]].append(r["value"])
    return found


def category_counts(rows: DataFrame, cols=ONE_HOT_COLUMNS) -> DataFrame:
    """(column_name, value, transactions) for every column and value, NULL included."""
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("transactions"))


def category_index_table(rows: DataFrame, cols=ONE_HOT_COLUMNS) -> DataFrame:
    """Frequency-ordered indexes per column (ties by code-point order), NULL bucket last.

    The window runs over the aggregated (column, value) table, not over rows.
    """
    counts = category_counts(rows, cols)
    non_null = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("transactions").desc(), F.col("value"))
    indexed = non_null.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))
    widths = non_null.groupBy("column_name").agg(F.count(F.lit(1)).alias("width"))
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("transactions"))
                           for c in cols])))
    null_rows = nulls.join(widths, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.coalesce(F.col("width"), F.lit(0)).cast("int").alias("category_index"),
        F.col("transactions").cast("bigint").alias("transactions"))
    return indexed.select("column_name", "value", "category_index", "transactions").unionByName(null_rows)


def one_hot_block(col: str, values: list[str]) -> F.Column:
    """An array with one 0/1 double per value; NULL and unseen values set no slot.

    The plan holds the values as one literal, so its size does not grow by an expression
    per slot.
    """
    width, zero = len(values), F.lit(0.0)
    if not width:
        return F.array().cast("array<double>")
    place = F.array_position(F.lit(values), F.col(col).cast("string")).cast("int")
    return F.when(place > 0, F.concat(
        F.array_repeat(zero, place - 1), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(width) - place),
    )).otherwise(F.array_repeat(zero, width))


@dataclass
class MarketFeaturesModel:
    """Fitted feature statistics; ``transform`` adds a ``features`` array."""

    global_mean: float | None
    market: DataFrame
    encodings: dict[str, DataFrame]
    categories: dict[str, list[str]]
    label: str = "label"
    slot_names: list[str] = field(default_factory=list)

    def transform(self, rows: DataFrame, output: str = "features", keep_parts: bool = False) -> DataFrame:
        """Add the feature array: numeric slots (NULL as 0), market mean, encodings, one-hot blocks.

        Rows whose market group or encoded value the fitted rows never saw get the
        fitted global mean label.
        """
        g = F.lit(self.global_mean).cast("double")
        m = self.market
        df = rows.join(m, [rows[k].eqNullSafe(m[f"_m_{k}"]) for k in MARKET_KEYS], "left").drop(
            *[f"_m_{k}" for k in MARKET_KEYS])
        for c, enc in self.encodings.items():
            df = df.join(enc, df[c].eqNullSafe(enc[f"_e_{c}"]), "left").drop(f"_e_{c}")
        parts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
        parts.append(F.coalesce(F.col("_area_mean_price"), g))
        parts += [F.coalesce(F.col(f"_{c}_encoded"), g) for c in self.encodings]
        blocks = [one_hot_block(c, self.categories[c]) for c in ONE_HOT_COLUMNS]
        out = df.withColumn(output, F.concat(F.array(*parts), *blocks))
        if keep_parts:
            out = out.withColumns({
                "area_mean_price": F.coalesce(F.col("_area_mean_price"), g),
                **{f"{c}_encoded": F.coalesce(F.col(f"_{c}_encoded"), g) for c in self.encodings},
            })
        return out.drop("_area_mean_price", *[f"_{c}_encoded" for c in self.encodings])

    def stored(self) -> MarketFeaturesModel:
        """The same model with its lookup tables written out.

        Nothing is computed again at the next use, and Spark knows the tables' size before it
        plans a join, so it sends small ones to the rows instead of shuffling the rows.
        """
        return replace(self, market=store(self.market, "market-means"),
                       encodings={c: store(table, f"encoded-{c}") for c, table in self.encodings.items()})

    @property
    def width(self) -> int:
        return len(self.slot_names)


class MarketFeatures:
    """Fits market means, target encodings and one-hot category lists on labelled rows."""

    def __init__(self, label: str = "label"):
        self.label = label

    def fit(self, rows: DataFrame) -> MarketFeaturesModel:
        y = F.col(self.label)
        global_mean = rows.agg(F.avg(y).alias("m")).first()["m"]
        market = (
            rows.where(F.col("area_name").isNotNull())
            .groupBy(*MARKET_KEYS).agg(F.avg(y).alias("_area_mean_price"))
            .select(*[F.col(k).alias(f"_m_{k}") for k in MARKET_KEYS], "_area_mean_price")
        )
        encodings = {
            c: rows.where(F.col(c).isNotNull()).groupBy(c).agg(F.avg(y).alias(f"_{c}_encoded"))
            .withColumnRenamed(c, f"_e_{c}")
            for c in ENCODED_COLUMNS
        }
        categories = collect_categories(category_index_table(rows, ONE_HOT_COLUMNS), ONE_HOT_COLUMNS)
        names = list(NUMERIC_FEATURES) + ["area_mean_price"] + [f"{c}_encoded" for c in ENCODED_COLUMNS]
        for c in ONE_HOT_COLUMNS:
            names += [f"{c}={v}" for v in categories[c]]
        return MarketFeaturesModel(global_mean, market, encodings, categories, self.label, names)


def attach_market_stats(df: DataFrame, stats: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Left join of keyed statistics onto each row; NULL keys never match."""
    right = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = [F.col(k) == F.col(f"_s_{k}") for k in keys]
    return df.join(right, cond, "left").drop(*[f"_s_{k}" for k in keys])


def target_encode(df: DataFrame, cols=ENCODED_COLUMNS, label: str = "label",
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_encoded``: the unsmoothed mean label of the value among ``fit_on`` rows.

    Values that ``fit_on`` lacks, and NULL, get the global mean label of ``fit_on``.
    Fitting on the rows being encoded (the default) lets each row's label feed its own
    encoding; pass a training side to avoid that.
    """
    fit_on = df if fit_on is None else fit_on
    g = fit_on.agg(F.avg(label)).first()[0]
    out = df
    for c in cols:
        enc = (fit_on.where(F.col(c).isNotNull()).groupBy(c).agg(F.avg(label).alias("_enc"))
               .withColumnRenamed(c, "_key"))
        out = (out.join(enc, out[c] == enc["_key"], "left")
               .withColumn(f"{c}_encoded", F.coalesce(F.col("_enc"), F.lit(g).cast("double")))
               .drop("_key", "_enc"))
    return out


def attach_global_mean(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """The table-wide mean of ``col`` on every row: one aggregate, then a literal.

    Equivalent to an unpartitioned window average without moving every row into a
    single partition.
    """
    m = df.agg(F.avg(col)).first()[0]
    return df.withColumn(out or f"{col}_global_mean", F.lit(m).cast("double"))


def standardize(df: DataFrame, means: list[float], scales: list[float], features: str = "features",
                out: str | None = None, inverse: bool = False) -> DataFrame:
    """Z-score (or undo it on) an array column slot by slot with fitted means and scales."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in scales])
    if inverse:
        expr = F.transform(F.col(features), lambda x, i: x * F.element_at(s, i + 1) + F.element_at(m, i + 1))
    else:
        expr = F.transform(F.col(features), lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))
    return df.withColumn(out or features, expr)


def index_categories(df: DataFrame, cols=ONE_HOT_COLUMNS) -> DataFrame:
    """Category index tables of ``cols`` (frequency order, ties by text, NULL bucket last)."""
    return category_index_table(df, cols)


def one_hot(df: DataFrame, cols=ONE_HOT_COLUMNS, categories: dict[str, list[str]] | None = None,
            suffix: str = "_onehot") -> DataFrame:
    """Add a 0/1 array per column with one slot per known value; NULL and unseen set none.

    Without ``categories`` the values are indexed from ``df`` itself (frequency order).
    """
    if categories is None:
        categories = collect_categories(category_index_table(df, cols), cols)
    return df.withColumns({f"{c}{suffix}": one_hot_block(c, categories[c]) for c in cols})


def assemble_features(df: DataFrame, numeric: list[str], arrays: list[str] = (), output: str = "features",
                      fill: float = 0.0) -> DataFrame:
    """Concatenate numeric columns (NULL as ``fill``) and array blocks into one double array."""
    parts = [F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in numeric])]
    parts += [F.col(a).cast("array<double>") for a in arrays]
    return df.withColumn(output, F.concat(*parts))
