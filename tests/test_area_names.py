"""Official areas by name, by code and by neither."""

from deedflow.plans.areas import official_areas


def test_name_outranks_code_and_case_does_not_matter(spark):
    codes = spark.createDataFrame(
        [(1, "Marina"), (2, "Old Town"), (3, "old town"), (4, None)], "area_id bigint, area_name_en string")
    pairs = [(2, " MARINA "), (2, "Nowhere"), (9, "Nowhere"), (None, None), (None, "Old Town"), (4, ""), (1, None)]
    rows = spark.createDataFrame([(*p, 5) for p in pairs], "area_id bigint, area_name string, records bigint")
    found = {(r[0], r[1]): tuple(r)[2:] for r in official_areas(rows, codes).collect()}
    assert found == {
        (2, " MARINA "): (1, "Marina", "name", 5),
        (2, "Nowhere"): (2, "Old Town", "code", 5),
        (9, "Nowhere"): (None, None, "none", 5),
        (None, None): (None, None, "none", 5),
        (None, "Old Town"): (2, "Old Town", "name", 5),
        (4, ""): (4, None, "code", 5),
        (1, None): (1, "Marina", "code", 5),
    }
