"""Column names and declared schemas of the sale tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 sale fields of the delivered sales file, in header order, with our
# snake_case names.
SALE_FIELDS = [
    "borough",
    "neighborhood",
    "building_class_category",
    "tax_class_at_present",
    "block",
    "lot",
    "ease_ment",
    "building_class_at_present",
    "address",
    "apartment_number",
    "zip_code",
    "residential_units",
    "commercial_units",
    "total_units",
    "land_square_feet",
    "gross_square_feet",
    "year_built",
    "tax_class_at_time_of_sale",
    "building_class_at_time_of_sale",
    "sale_price",
    "sale_date",
]

# The header line of the delivered sales file: the same 21 fields as written
# by the city's rolling-sales export.
CSV_HEADER = (
    "BOROUGH,NEIGHBORHOOD,BUILDING CLASS CATEGORY,TAX CLASS AT PRESENT,BLOCK,LOT,"
    "EASE-MENT,BUILDING CLASS AT PRESENT,ADDRESS,APARTMENT NUMBER,ZIP CODE,"
    "RESIDENTIAL UNITS,COMMERCIAL UNITS,TOTAL UNITS,LAND SQUARE FEET,"
    "GROSS SQUARE FEET,YEAR BUILT,TAX CLASS AT TIME OF SALE,"
    "BUILDING CLASS AT TIME OF SALE,SALE PRICE,SALE DATE"
)

# Declared text schema of the 21 fields: nothing is inferred on read.
SALE_FIELDS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in SALE_FIELDS])

SALE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("source_file", T.StringType(), False),
    ]
    + list(SALE_FIELDS_SCHEMA.fields)
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

BUILDING_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("building_class", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("tax_class", T.StringType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("retired", T.BooleanType(), False),
    ]
)

# The typed business columns of a clean sale, in output order.
CLEAN_COLUMNS = [
    "borough",
    "building",
    "zipcode",
    "residential",
    "commercial",
    "year_built",
    "tax_class",
    "building_class",
    "sale_date",
    "sale_price",
    "year_month",
]

# The ten columns the report profiles (the clean columns without the label).
PROFILE_COLUMNS = CLEAN_COLUMNS[:-1]

# Factor orders of the effect models.
NESTED_FACTORS = ["borough", "commercial", "building", "zipcode"]
SHRUNK_FACTORS = ["borough", "building", "zipcode", "commercial"]
