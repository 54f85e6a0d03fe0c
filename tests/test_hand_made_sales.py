"""Sale jobs on a few rows made up for these tests."""

from __future__ import annotations

import datetime

from effectlab.plans import sales
from effectlab.schema import BUILDING_CLASSES_SCHEMA, CSV_HEADER, FEED_LINES_SCHEMA, SALE_FIELDS, SALE_RECORDS_SCHEMA


def _sale(**fields):
    return {name: None for name in SALE_FIELDS} | fields


def test_repeated_sales_agree_in_every_field(spark, tmp_path):
    first = _sale(address="1 MAIN ST", neighborhood="A")
    others = [dict(first), _sale(address="1 main st", neighborhood="A"), _sale(address="1 MAIN STA", neighborhood="")]
    rows = []
    for i, fields in enumerate([first, *others]):
        values = fields | {"record_id": 10 + i, "received_at": datetime.datetime(2017, 1, 1 + i), "source_file": "a.csv"}
        rows.append(tuple(values[f.name] for f in SALE_RECORDS_SCHEMA.fields))
    spark.createDataFrame(rows, SALE_RECORDS_SCHEMA).write.parquet(f"{tmp_path}/sale_records.parquet")
    (group,) = sales.repeated_sale_groups(spark, str(tmp_path)).collect()
    assert (group["first_record_id"], group["n"]) == (10, 2)
    assert group["last_received"] - group["first_received"] == datetime.timedelta(days=1)


def test_csv_ingest_reads_a_folder_of_files(spark, tmp_path):
    values = {name: "" for name in SALE_FIELDS} | {"sale_price": "250000", "zip_code": "10001"}
    (tmp_path / "csv").mkdir()
    line = ",".join(values.values())
    (tmp_path / "csv" / "a.csv").write_text(f"{CSV_HEADER}\n{line}\nbroken\n")
    (tmp_path / "csv" / "b.csv").write_text(f"{CSV_HEADER}\n{line}\n")
    clean = sales.sales_csv_ingest(spark, "", out_dir=f"{tmp_path}/out", csv_files=f"{tmp_path}/csv")
    assert sorted((r["file_name"], r["line_no"], r["sale_price"]) for r in clean.collect()) == [
        ("a.csv", 2, 250000.0),
        ("b.csv", 2, 250000.0),
    ]
    (bad,) = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert (bad["file_name"], bad["line_no"], bad["line"]) == ("a.csv", 3, "broken")


def test_every_line_of_a_csv_folder_is_accounted_for(spark, tmp_path):
    """Files in folders named after them; names with signs that paths escape."""
    values = {name: "" for name in SALE_FIELDS} | {"sale_price": "250000", "zip_code": "10001"}
    good, cheap = ",".join(values.values()), ",".join((values | {"sale_price": "10"}).values())
    texts = {
        "a b%1.csv": [CSV_HEADER, good, good, cheap, "broken", "", CSV_HEADER],
        "007": [good],
        "A B%1.csv": ["", CSV_HEADER + "x"],
    }
    rows = [(name, line) for name, lines in texts.items() for line in lines]
    files = spark.createDataFrame(rows, "file_name string, line string").coalesce(1)
    files.write.partitionBy("file_name").text(f"{tmp_path}/csv")
    found = sales.load_csv_folder(spark, f"{tmp_path}/csv", f"{tmp_path}/out", named_folders=True)
    assert sorted(map(tuple, found.collect())) == [
        ("007", 1, 0, 0, 0, 1),
        ("A B%1.csv", 2, 0, 1, 1, 0),
        ("a b%1.csv", 7, 1, 3, 1, 2),
    ]
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").where("file_name = 'a b%1.csv'")
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6, 7]


def _write_sales(spark, path, rows):
    """Raw sales from (borough, zip code, price) texts; all else is null."""
    full = []
    for i, (borough, zip_code, price) in enumerate(rows):
        values = _sale(borough=borough, zip_code=zip_code, sale_price=price) | {
            "record_id": i, "received_at": datetime.datetime(2024, 1, 1), "source_file": "a.csv"
        }
        full.append(tuple(values[f.name] for f in SALE_RECORDS_SCHEMA.fields))
    spark.createDataFrame(full, SALE_RECORDS_SCHEMA).write.parquet(f"{path}/sale_records.parquet")


def test_class_codes_missing_from_the_list(spark, tmp_path):
    rows = [
        _sale(zip_code="10001", sale_price=price, building_class_at_time_of_sale=code)
        | {"record_id": i, "received_at": datetime.datetime(2024, 1, 1), "source_file": "a.csv"}
        for i, (code, price) in enumerate([("A1", "5000"), ("Z9 ", "5000"), ("Z9", "6000"), ("Y1", "10"), (None, "5000")])
    ]
    raw = spark.createDataFrame([tuple(r[f.name] for f in SALE_RECORDS_SCHEMA.fields) for r in rows], SALE_RECORDS_SCHEMA)
    raw.write.parquet(f"{tmp_path}/sale_records.parquet")
    spark.createDataFrame([("A1", "ONE", "1", "house", False)], BUILDING_CLASSES_SCHEMA).write.parquet(f"{tmp_path}/building_classes.parquet")
    found = sales.unknown_building_classes(spark, str(tmp_path)).collect()
    assert [(r["building_class"], r["n"]) for r in found if r["building_class"]] == [("Z9", 2)]


def test_models_of_two_boroughs(spark, tmp_path):
    """Prices depend on the borough alone, so its effect explains them whatever the
    order, and a level seen only in validation voids the strict scores."""
    _write_sales(spark, tmp_path, [("1", "10001", "2000")] * 40 + [("2", "10002", "6000")] * 40)
    orders = sales.effect_order_comparison(spark, str(tmp_path)).collect()
    assert len(orders) == 2 and all(abs(r["rmse"]) < 1e-6 and r["n_unseen"] == 0 for r in orders)
    strict = {r["step"]: r["rmse"] for r in sales.leaderboard_strict_unseen(spark, str(tmp_path)).collect()}
    assert abs(strict[1] - 2000) < 1e-6 and abs(strict[2]) < 1e-6

    drawn = [r["sale_id"] for r in sales.stratified_split(spark, str(tmp_path)).where("is_validation").collect()]
    rows = [("1", "10001", "2000")] * 40 + [("2", "10002", "6000")] * 40
    rows[drawn[0]] = ("3", *rows[drawn[0]][1:])
    _write_sales(spark, f"{tmp_path}/unseen", rows)
    strict = {r["step"]: r["rmse"] for r in sales.leaderboard_strict_unseen(spark, f"{tmp_path}/unseen").collect()}
    assert strict[1] is not None and {strict[k] for k in range(2, 7)} == {None}


def test_feed_sales_get_the_price_of_their_borough(spark, tmp_path):
    _write_sales(spark, tmp_path, [("1", "10001", "2000")] * 40 + [("2", "10002", "6000")] * 40)
    line = lambda borough, zip_code: ",".join(
        ({name: "" for name in SALE_FIELDS} | {"borough": borough, "zip_code": zip_code, "sale_price": "5000"}).values()
    )
    lines = [("f.csv", 1, CSV_HEADER), ("f.csv", 2, line("2", "10002")), ("f.csv", 3, line("9", "10002")), ("f.csv", 4, "cut")]
    spark.createDataFrame(lines, FEED_LINES_SCHEMA).write.parquet(f"{tmp_path}/sale_feed_lines.parquet")
    assert sales.best_lambda(spark, str(tmp_path)).first()["lambda"] == 0
    first, second = sorted(sales.score_feed_sales(spark, str(tmp_path)).collect(), key=lambda r: r["line_no"])
    assert (first["line_no"], first["unseen"], round(first["prediction"], 6)) == (2, False, 6000.0)
    assert (second["line_no"], second["unseen"], round(second["prediction"], 6)) == (3, True, 4000.0)
