"""Remove runs of lines that repeat earlier ones, with a suffix array of lines.

Each line is a symbol. Prefix doubling ranks the suffixes of all documents by
their first 1, 2, 4, ... lines: a rank comes from the pair of ranks half as long,
so one round is a sort of distinct pairs, spread over range partitions. Suffixes
that share their first ``m`` lines form an interval of the suffix array whose
common prefix is at least ``m`` long; its earliest suffix is the original and the
others are copies. Lines that occur once can't be in a copy and are left out.

A line too short to count as a run is a copy all the same if many documents hold it,
such as a license line between texts that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.llm.expressions import unused
from effectlab.session import materialize, shuffle_partitions

MIN_WORDS = 10
COMMON_DOCS = 50  # documents that hold a short line, from which on it is removed
MOST = 10_000  # keys with more than this part of all rows are fewer than that
# Scripts written without spaces; two of their characters count as a word.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line: document, place, hash, number of words (at least 1,
    so that a run of blank lines counts as well) and whether it is blank."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    spaced = F.length("line") - F.length(F.translate("line", " ", "")) + 1
    unspaced = F.length(F.regexp_replace("line", f"[^{UNSPACED}]+", "")) / 2
    unspaced = F.when(F.octet_length("line") > F.length("line"), unspaced).otherwise(0).cast("int")
    words, blank = F.greatest(F.lit(1), spaced, unspaced), ~F.col("line").rlike(r"\S")
    return rows.select("doc_id", "version", "pos", F.xxhash64("line").alias("r0"), words.alias("words"), blank.alias("blank"))


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with the column ``value`` that ``table`` holds for their ``keys``, null if
    it has none or the last key is null. ``often`` in the table says how many rows hold
    the keys. Fewer than ``MOST`` keys can each be held by more than a ``MOST``-th of
    the rows: these are broadcast, and their rows are spread over all tasks."""
    table = materialize(table)
    total = table.agg(F.sum("often")).first()[0] or 0
    named = lambda side: [F.col(k).alias(f"{side}_{k}") for k in keys] + [F.col(value).alias(f"{side}_value")]
    common, rest = table.filter(F.col("often") * MOST > total).select(named("_c")), table.select(named("_t"))
    *others, last = keys
    found = rows.join(F.broadcast(common), [F.col(k) == F.col(f"_c_{k}") for k in keys], "left")
    open_key = F.col(last).isNotNull() & F.col("_c_value").isNull()
    found = found.withColumn("_key", F.when(open_key, F.col(last)).otherwise(F.xxhash64("doc_id", "pos")))
    same = [F.col(k) == F.col(f"_t_{k}") for k in others] + [F.col("_key") == F.col(f"_t_{last}")]
    held = F.when(F.col(last).isNotNull(), F.coalesce("_c_value", "_t_value"))
    return found.join(rest, same, "left").select(*rows.columns, held.alias(value))


def _double(suffixes: DataFrame, k: int) -> DataFrame:
    """Add the ranks ``r{k+1}`` by twice as many lines as ``r{k}``."""
    run = Window.partitionBy("doc_id", "version", "run").orderBy("pos")
    paired = suffixes.withColumn("after", F.lead(f"r{k}", 1 << k).over(run))
    pairs = paired.filter("after IS NOT NULL").groupBy(f"r{k}", "after").agg(F.count(F.lit(1)).alias("often"))
    ordered = pairs.repartitionByRange(shuffle_partitions(suffixes.sparkSession), f"r{k}", "after")
    ranks = ordered.sortWithinPartitions(f"r{k}", "after").withColumn(f"r{k + 1}", F.monotonically_increasing_id())
    return materialize(_look_up(paired, ranks, [f"r{k}", "after"], f"r{k + 1}").drop("after"))


def _common_lines(lines: DataFrame, min_words: int, common_docs: int) -> DataFrame:
    """The places of short lines held by ``common_docs`` documents or more, but for
    the first place of each."""
    short = lines.filter((F.col("words") < min_words) & ~F.col("blank")).select("r0", "doc_id", "version", "pos")
    held = short.groupBy("r0", "doc_id", "version").agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("rows"))
    first = held.groupBy("r0").agg(
        F.min(F.struct("doc_id", "pos")).alias("first"), F.count(F.lit(1)).alias("n"), F.sum("rows").alias("often")
    )
    copies = _look_up(short, first.filter(F.col("n") >= common_docs), ["r0"], "first").filter(F.struct("doc_id", "pos") > F.col("first"))
    return copies.select("doc_id", "version", "pos")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, common_docs: int = COMMON_DOCS) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``removed`` (places of
    lines) of documents with lines in a run that occurs earlier.

    A run counts if it has ``min_words`` words or more, or if it is a line with text
    that ``common_docs`` documents or more hold. Earlier means in a document with a
    smaller id, or further up in the same one.
    """
    lines = _lines(docs)
    often = lines.groupBy("r0").agg(F.count(F.lit(1)).alias("often")).filter("often > 1")
    lines = _look_up(lines, often, ["r0"], "often").filter("often IS NOT NULL").drop("often").distinct()
    by_place = Window.partitionBy("doc_id", "version").orderBy("pos")
    suffixes = materialize(lines.withColumn("run", F.col("pos") - F.row_number().over(by_place)))
    common = _common_lines(suffixes, min_words, common_docs)
    suffixes = suffixes.drop("blank")
    # The shortest runs that count have up to ``min_words`` lines; two overlapping
    # stretches of the largest power of two within that describe each of them.
    for k in range(min_words.bit_length() - 1):
        suffixes = _double(suffixes, k)

    # Runs that lose their first or last line fall short: longer ones consist of them.
    runs = []
    order = Window.partitionBy("doc_id", "version", "run").orderBy("pos")
    for m in range(1, min_words + 1):
        k = m.bit_length() - 1
        words = F.sum("words").over(order.rowsBetween(0, m - 1))
        last = F.lead("words", m - 1).over(order) if m > 1 else F.col("words")
        short = (words - last < min_words) | (words - F.col("words") < min_words)
        rest = F.lead(f"r{k}", m - (1 << k)).over(order) if m > 1 << k else F.col(f"r{k}")
        fits = last.isNotNull() & (words >= min_words) & short
        runs.append(F.when(fits, F.struct(F.lit(m).alias("m"), F.col(f"r{k}").alias("head"), rest.alias("rest"))))
    found = suffixes.select("doc_id", "version", "pos", F.array_compact(F.array(*runs)).alias("runs"))
    found = materialize(found.select("doc_id", "version", "pos", F.explode("runs").alias("key")).select("doc_id", "version", "pos", "key.*"))
    place = F.struct("doc_id", "pos")
    run = ["m", "head", "rest"]
    first = found.groupBy(run).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("often")).filter("often > 1")
    copies = _look_up(found, first, run, "first").filter(place > F.col("first"))
    covered = copies.select("doc_id", "version", F.explode(F.sequence("pos", F.col("pos") + F.col("m") - 1)).alias("pos"))
    return covered.union(common).groupBy("doc_id", "version").agg(F.collect_set("pos").alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, common_docs: int = COMMON_DOCS) -> DataFrame:
    """``docs`` without the lines of repeated runs, with the counts ``n_lines``
    and ``n_removed`` (with an underscore added if ``docs`` has such a column). All
    rows stay, even if no line is left (the text is then empty). Null texts stay null
    and have no lines. Rows with a null id stay whole, and nothing counts as a copy of
    them. Rows with equal id and text count as one document, so none of them is a copy
    of another.
    """
    key, version, gone = (unused(docs, c) for c in ("_id", "_version", "_removed"))
    rows = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    removed = repeated_lines(rows, min_words, common_docs).select(
        F.col("doc_id").alias(key), F.col("version").alias(version), F.col("removed").alias(gone)
    )
    same = (docs["doc_id"] == F.col(key)) & (F.xxhash64(docs["text"]) == F.col(version))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(removed, same, "left")
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(c) for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias(unused(docs, "n_lines")),
        F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).alias(unused(docs, "n_removed")),
    )


def documents_without_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` with its text after repeated runs are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
