"""Feature blocks of many categories, encodings free of their own fold, and CSV files that keep text as it is."""

from pyspark.sql import functions as F

from deedflow.operators.features import category_index_table, collect_categories, one_hot
from deedflow.plans.modelframe import oof_encoding, scaling_stats
from deedflow.sources.tables import CSV_NULL, read_csv, write_csv


def test_one_hot_takes_any_number_of_categories(spark):
    rows = spark.range(6001).select(F.when(F.col("id") < 6000, F.format_string("v%05d", "id")).alias("kind"))
    known = collect_categories(category_index_table(rows, ["kind"]), ["kind"])
    assert len(known["kind"]) == 6000
    odd = spark.createDataFrame([("v00003",), (None,), ("unseen",), ("v05999",)], "kind string")
    found = [r[0] for r in one_hot(odd, ["kind"], known).select("kind_onehot").collect()]
    assert [len(x) for x in found] == [6000] * 4
    assert [[i for i, v in enumerate(x) if v] for x in found] == [[3], [], [], [5999]]


def test_out_of_fold_means_do_not_change_with_labels_of_their_own_fold(spark):
    rows = [("a", i % 5, 0.1 * i + 1 / 3) for i in range(50)] + [("b", 2, 7.7)]
    seen = []
    for factor in (1.0, 1e6):
        df = spark.createDataFrame([(v, f, y * factor if f == 2 else y) for v, f, y in rows], "v string, fold int, label double")
        values, overall = oof_encoding(df.coalesce(1), "v")
        seen.append((sorted(map(tuple, values.where("fold = 2").collect())), overall.where("fold = 2").first()["_g"]))
    assert seen[0] == seen[1]
    assert seen[0][0][1] == ("b", 2, None)


def test_csv_files_give_the_same_rows_back(spark, tmp_path):
    rows = [(" 01-02-2020 ", "x"), ("", None), (None, ""), ('say "a, b"', "back\\slash"), ("two\nlines", "\ttab"), ('\\"', "é"),
            ("mac\rline", "dos\r\nline"), ("\r", "\n"), (",", "'"), ('"', '""'), ("#", "دبي"),
            ("\\N", None), ("\\\\N", "\\"), ("N", "\\\\")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema, null=CSV_NULL)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))

    # Files with both kinds of line ends in one folder; the last column is a number.
    numbered = df.withColumn("n", F.lit(7))
    write_csv(numbered, str(tmp_path / "mixed"))
    written = lambda v: "\\" + v if v.startswith("\\") else v
    with open(tmp_path / "mixed" / "dos.csv", "w", newline="", encoding="utf-8") as file:
        file.write("a,b,n\r\n")
        for r in rows:
            quoted = [CSV_NULL if v is None else '"' + written(v).replace('"', '""') + '"' for v in r]
            file.write(",".join([*quoted, "7"]) + "\r\n")
    back = read_csv(spark, str(tmp_path / "mixed"), numbered.schema, null=CSV_NULL)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, [(*r, 7) for r in rows] * 2))


def test_scaling_of_thousands_of_slots_in_one_pass(spark):
    rows = spark.range(40).select(F.expr("transform(sequence(0, 4999), i -> double(if(i = id, 1, if(i = 4999, 3, 0))))").alias("features"),
                                  F.col("id").cast("double").alias("label"))
    got = {r.feature: r for r in scaling_stats(rows, [f"s{i}" for i in range(5000)]).collect()}
    assert len(got) == 5001 and abs(got["s7"].mean - 1 / 40) < 1e-12 and abs(got["s7"].scale - (1 / 40 * 39 / 40) ** 0.5) < 1e-12
    assert (got["s4999"].mean, got["s4999"].scale, got["s100"].scale) == (3.0, 1.0, 1.0) and got["label"].slot is None
    assert {r.scale for r in scaling_stats(rows.limit(0), ["a"]).collect()} == {1.0}
