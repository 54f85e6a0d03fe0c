"""Cleaning: raw text fields -> typed, filtered sale rows.

One projection and one filter over the scan: no shuffle. Only the ten
business fields and the key are read from the raw table (column pruning), and
the implied ``IS NOT NULL`` tests on price and zip code reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.parsing import (
    date_prefix,
    decimal_number,
    time_of_day_seconds,
    trim_text,
    whole_number,
    year_month,
)
from effectlab.schema import CLEAN_COLUMNS

PRICE_FLOOR = 1000


def typed_sale_columns(fields: DataFrame) -> dict[str, Column]:
    """Typed business columns computed from the raw text fields."""
    sale_date = date_prefix("sale_date")
    return {
        "borough": whole_number("borough"),
        "building": trim_text("building_class_category"),
        "zipcode": whole_number("zip_code"),
        "residential": whole_number("residential_units"),
        "commercial": whole_number("commercial_units"),
        "year_built": whole_number("year_built"),
        "tax_class": whole_number("tax_class_at_time_of_sale"),
        "building_class": trim_text("building_class_at_time_of_sale"),
        "sale_date": sale_date,
        "sale_price": decimal_number("sale_price"),
        "year_month": F.when(sale_date.isNotNull(), year_month(sale_date)),
    }


def price_text_passes(price_text: Column) -> Column:
    """The literal floor: trimmed price text sorts after ``'1000'`` as text."""
    return trim_text(price_text) > F.lit(str(PRICE_FLOOR))


def clean_sales(
    raw: DataFrame,
    key: Sequence[str] | None = None,
    price_rule: str = "number",
    with_sale_time: bool = False,
) -> DataFrame:
    """Typed sale rows that pass the price floor and have a real zip code.

    ``raw`` holds the 21 text fields; ``key`` names the columns that identify
    a row (default: ``record_id``, renamed ``sale_id``). ``price_rule`` is
    ``"number"`` (the price read as a number must exceed 1,000), ``"text"``
    (the price text must sort after ``'1000'``, as a text comparison before
    any number is read) or ``"missing"`` (the sales that ``"number"`` drops for
    their price: it is no number or at most 1,000). With ``with_sale_time`` the row keeps
    ``sale_seconds``, the time of day written with the sale date (0 for
    midnight or no time), for the weekly profile.
    """
    if key is None:
        key_cols = [F.col("record_id").cast("long").alias("sale_id")]
    else:
        key_cols = [F.col(k) for k in key]
    typed = typed_sale_columns(raw)
    zip_ok = typed["zipcode"].isNotNull() & (typed["zipcode"] != 0)
    if price_rule == "number":
        price_ok = F.col("sale_price").isNotNull() & (typed["sale_price"] > PRICE_FLOOR)
    elif price_rule == "text":
        price_ok = F.col("sale_price").isNotNull() & price_text_passes(F.col("sale_price"))
    elif price_rule == "missing":
        price_ok = typed["sale_price"].isNull() | (typed["sale_price"] <= PRICE_FLOOR)
    else:
        raise ValueError(f"price_rule must be 'number', 'text' or 'missing', not {price_rule!r}")
    # The IS NOT NULL tests are implied by the filter; stated on the raw columns
    # they are pushed to the Parquet scan.
    kept = raw.where(price_ok & F.col("zip_code").isNotNull() & zip_ok)
    extra = [time_of_day_seconds("sale_date").alias("sale_seconds")] if with_sale_time else []
    return kept.select(*key_cols, *[typed[c].alias(c) for c in CLEAN_COLUMNS], *extra)
