"""Delivered CSV files of the sales feed.

Files are kept as physical lines ``(file_name, line_no, line)`` so that every
line can be accounted for: it is either a data line, the header at line 1, or
a quarantined line with a reason. Parsing uses the declared 21-field text
schema of ``effectlab.schema``; no type is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from effectlab.functions import csv as csvf
from effectlab.functions.parsing import blank_to_null
from effectlab.schema import CSV_HEADER, SALE_FIELDS, SALE_FIELDS_SCHEMA


def lines_from_text(files: DataFrame, name_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """Split whole-file texts into numbered physical lines.

    A final line break ends the last line rather than starting an empty one.
    Carriage returns stay on the line; the parser drops them.
    """
    text = F.col(text_col)
    # Drop the one line break that ends the file, then split on the others.
    body = F.when(text.endswith("\n"), F.expr(f"substring({text_col}, 1, length({text_col}) - 1)")).otherwise(text)
    return files.select(
        F.col(name_col).alias("file_name"), F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


# The text of a file, and its name if it lies in a folder named after it.
_NAMED_FILES_SCHEMA = "value string, file_name string"


def whole_files(reader: DataFrameReader | DataStreamReader, path: str, named_folders: bool = False) -> DataFrame:
    """``file_name`` and whole text (``value``) of the CSV files under ``path``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. With ``named_folders``
    each file lies in a folder ``file_name=<name>`` that carries its name, as
    Spark writes them; otherwise its own name counts.
    """
    reader = reader.format("text").option("wholetext", "true")
    if named_folders:
        return reader.schema(_NAMED_FILES_SCHEMA).load(path).select("file_name", "value")
    return reader.load(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_feed_files(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """Physical lines of the CSV files under ``path`` (see ``whole_files``).

    Each file is read whole so line numbers are exact. Delivered files are
    bounded (a few thousand lines each), and files are spread over tasks.
    """
    return lines_from_text(whole_files(spark.read, path, named_folders))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files read with Spark's CSV source: a header row, the
    declared 21-field text schema (nothing inferred), ``"`` as quote and
    escape, every field trimmed and empty fields null.

    No row is dropped: a row that does not fit the schema keeps its raw text
    in ``malformed_line`` (null for good rows). Line numbers are not known to
    this reader; use ``read_feed_files`` + ``classify_lines`` when every line
    must be traced to its file position.
    """
    schema = T.StructType(list(SALE_FIELDS_SCHEMA.fields) + [T.StructField("malformed_line", T.StringType())])
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "malformed_line")
        .option("enforceSchema", "true")
        .csv(path)
    )
    return rows.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[blank_to_null(F.col(c)).alias(c) for c in SALE_FIELDS],
        F.col("malformed_line"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every line as ``data``, ``header`` (line 1) or ``quarantine``.

    Adds ``kind``, ``reason`` (null unless quarantined) and ``fields`` (the
    raw field texts of data lines).
    """
    text = csvf.strip_carriage_return(F.col("line"))
    is_header = text == F.lit(CSV_HEADER)
    ok = csvf.well_formed(text, len(SALE_FIELDS))
    kind = (
        F.when(is_header & (F.col("line_no") == 1), F.lit("header"))
        .when(~is_header & ok, F.lit("data"))
        .otherwise(F.lit("quarantine"))
    )
    reason = (
        F.when(kind != "quarantine", F.lit(None).cast("string"))
        .when(is_header, F.lit("repeated header"))
        .when(F.length(F.btrim(text, F.lit(" \t"))) == 0, F.lit("empty line"))
        .when(~csvf.parses(text), F.lit("unbalanced or misplaced quote"))
        .otherwise(F.concat(F.lit("field count "), csvf.field_count(text).cast("string")))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        reason.alias("reason"),
        F.when(kind == "data", csvf.fields(text)).alias("fields"),
    )


def parsed_fields(classified: DataFrame) -> DataFrame:
    """The data lines as 21 trimmed text fields; empty fields are null."""
    # One lambda over the array keeps the generated code small for 21 fields.
    values = F.transform(F.col("fields"), lambda raw: blank_to_null(csvf.unquote(raw)))
    data = classified.where(F.col("kind") == "data").select("file_name", "line_no", values.alias("_v"))
    return data.select("file_name", "line_no", *[F.col("_v")[i].alias(name) for i, name in enumerate(SALE_FIELDS)])


def quarantine(classified: DataFrame) -> DataFrame:
    """The lines that are neither data lines nor the header at line 1."""
    return classified.where(F.col("kind") == "quarantine").select("file_name", "line_no", "line", "reason")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """One row of 21 text fields per well-formed data line."""
    return parsed_fields(classify_lines(lines))
