"""Comparable sales: evidence of the value of sales recorded without a real price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.operators.cleaning import clean_sales
from effectlab.plans.sales import sale_fields_digest
from effectlab.schema import SALE_FIELDS
from effectlab.session import materialize
from effectlab.sources.tables import sale_records

SHOWN = 5
KIND = ["zipcode", "building"]


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """For every sale without a real price, the latest earlier sales of the same
    building category and zip code."""
    raw = sale_records(spark, folder)
    priced = clean_sales(raw.withColumn("digest", sale_fields_digest(SALE_FIELDS)), key=["record_id", "digest"])
    # Fields that follow from the digest are grouped too, which keeps one row of each sale.
    once = priced.groupBy("digest", *KIND, "sale_date", "sale_price").agg(F.min("record_id").alias("sale_id"))
    return latest_before(clean_sales(raw, price_rule="missing"), once)


def latest_before(subjects: DataFrame, sales: DataFrame, shown: int = SHOWN) -> DataFrame:
    """The ``shown`` latest of ``sales`` before each of ``subjects``, of the same kind:
    ``sale_id``, ``rank`` and the comparable's ``id``, ``date`` and ``price``. On equal
    dates the smaller id comes first. A null kind or date fits nothing.

    Only the first ``shown`` sales of a day can be among the latest, and each day of a
    kind needs one lookup however many subjects it has. So the ordered steps see a few
    rows for each kind and day, whatever the number of sales.
    """
    known = lambda df: df.dropna(subset=[*KIND, "sale_date"])
    day = Window.partitionBy(*KIND, "sale_date").orderBy("sale_id")
    first = known(sales).withColumn("place", F.row_number().over(day)).where(F.col("place") <= shown)
    one = F.struct((-F.unix_date("sale_date")).alias("back"), F.col("sale_id").alias("id"), F.col("sale_date").alias("date"), F.col("sale_price").alias("price"))
    days = first.groupBy(*KIND, "sale_date").agg(F.collect_list(one).alias("own"))
    # Every day has a sale, so the latest few lie within as many days.
    recent = F.flatten(F.collect_list("own").over(Window.partitionBy(*KIND).orderBy("sale_date").rowsBetween(1 - shown, 0)))
    days = days.select(*KIND, "sale_date", F.lit(True).alias("after"), F.slice(F.array_sort(recent), 1, shown).alias("latest"))

    subjects = known(subjects).select("sale_id", *KIND, "sale_date")
    asked = subjects.select(*KIND, "sale_date").distinct()
    asked = asked.select("*", F.lit(False).alias("after"), F.lit(None).cast(days.schema["latest"].dataType).alias("latest"))
    so_far = Window.partitionBy(*KIND).orderBy("sale_date", "after").rowsBetween(Window.unboundedPreceding, 0)
    found = days.unionByName(asked).withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
    found = materialize(found.where(~F.col("after") & F.col("latest").isNotNull()).drop("after"))
    each = subjects.join(found, [*KIND, "sale_date"]).select("sale_id", F.posexplode("latest").alias("place", "x"))
    return each.select(
        "sale_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("x.id").alias("comparable_id"),
        F.col("x.date").alias("comparable_date"), F.col("x.price").alias("comparable_price"),
    )
