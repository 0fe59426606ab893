"""Declared schemas of the registry tables.

Reading with a declared schema avoids an inference pass over the data and pins the
column types the cleaning rules rely on.
"""

from pyspark.sql import types as T

# The 46 columns of the raw registry export, in the order the export defines them.
EXPORT_COLUMNS = [
    ("transaction_id", T.StringType()),
    ("procedure_id", T.LongType()),
    ("trans_group_id", T.LongType()),
    ("property_type_id", T.LongType()),
    ("property_sub_type_id", T.LongType()),
    ("reg_type_id", T.LongType()),
    ("area_id", T.LongType()),
    ("project_number", T.LongType()),
    ("instance_date", T.StringType()),
    ("procedure_name_en", T.StringType()),
    ("procedure_name_ar", T.StringType()),
    ("trans_group_en", T.StringType()),
    ("trans_group_ar", T.StringType()),
    ("property_type_en", T.StringType()),
    ("property_type_ar", T.StringType()),
    ("property_sub_type_en", T.StringType()),
    ("property_sub_type_ar", T.StringType()),
    ("property_usage_en", T.StringType()),
    ("property_usage_ar", T.StringType()),
    ("reg_type_en", T.StringType()),
    ("reg_type_ar", T.StringType()),
    ("area_name_en", T.StringType()),
    ("area_name_ar", T.StringType()),
    ("building_name_en", T.StringType()),
    ("building_name_ar", T.StringType()),
    ("project_name_en", T.StringType()),
    ("project_name_ar", T.StringType()),
    ("master_project_en", T.StringType()),
    ("master_project_ar", T.StringType()),
    ("rooms_en", T.StringType()),
    ("rooms_ar", T.StringType()),
    ("nearest_landmark_en", T.StringType()),
    ("nearest_landmark_ar", T.StringType()),
    ("nearest_metro_en", T.StringType()),
    ("nearest_metro_ar", T.StringType()),
    ("nearest_mall_en", T.StringType()),
    ("nearest_mall_ar", T.StringType()),
    ("has_parking", T.IntegerType()),
    ("procedure_area", T.DoubleType()),
    ("actual_worth", T.DoubleType()),
    ("meter_sale_price", T.DoubleType()),
    ("rent_value", T.DoubleType()),
    ("meter_rent_price", T.DoubleType()),
    ("no_of_parties_role_1", T.IntegerType()),
    ("no_of_parties_role_2", T.IntegerType()),
    ("no_of_parties_role_3", T.IntegerType()),
]

EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])
EXPORT_NAMES = [n for n, _ in EXPORT_COLUMNS]

# Change feed: message header followed by the full export row.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
    ]
    + list(EXPORT_SCHEMA.fields)
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("area_id", T.LongType(), True),
        T.StructField("area_name", T.StringType(), True),
        T.StructField("master_project", T.StringType(), True),
        T.StructField("property_type", T.StringType(), True),
        T.StructField("property_sub_type", T.StringType(), True),
        T.StructField("property_usage", T.StringType(), True),
        T.StructField("reg_type", T.StringType(), True),
        T.StructField("procedure_name", T.StringType(), True),
        T.StructField("rooms", T.StringType(), True),
        T.StructField("has_parking", T.IntegerType(), True),
        T.StructField("procedure_area", T.DoubleType(), True),
        T.StructField("nearest_landmark", T.StringType(), True),
        T.StructField("nearest_metro", T.StringType(), True),
        T.StructField("nearest_mall", T.StringType(), True),
    ]
)

AREA_CODES_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType(), True),
        T.StructField("area_name_en", T.StringType(), True),
        T.StructField("area_name_ar", T.StringType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

PROCEDURE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("procedure_id", T.LongType(), True),
        T.StructField("procedure_name_en", T.StringType(), True),
        T.StructField("procedure_name_ar", T.StringType(), True),
        T.StructField("trans_group_id", T.LongType(), True),
        T.StructField("trans_group_en", T.StringType(), True),
        T.StructField("trans_group_ar", T.StringType(), True),
    ]
)

SCHEMAS = {
    "land_transactions": EXPORT_SCHEMA,
    "transaction_updates": UPDATE_SCHEMA,
    "valuation_requests": REQUEST_SCHEMA,
    "area_codes": AREA_CODES_SCHEMA,
    "procedure_codes": PROCEDURE_CODES_SCHEMA,
}
