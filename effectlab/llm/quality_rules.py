"""Reject poor documents by rules that are tried in the order that costs least.

Each rule is tried on a sample: how long it takes and what share it rejects. Rules
then run by rejection per cost, and a document that fails one is not shown to the
next. The order changes the time, not which documents are kept.

Everything is a column expression. Repeated word windows are found by sorting the
hashes of a text's windows within its row, so no word is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.expressions import let
from effectlab.session import materialize, materialize_counted

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
SAMPLE_ROWS = 2_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur more than once."""

    def covered(w: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))).alias("h"), i.alias("i"))
        found = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window))
        return let(found, starts)

    def starts(found: Column) -> Column:
        n = F.size(found)
        same = lambda i, j: F.get(found, i)["h"].eqNullSafe(F.get(found, j)["h"])
        again = F.filter(F.sequence(F.lit(0), n - 1), lambda i: ((i > 0) & same(i, i - 1)) | same(i, i + 1))
        return let(F.sort_array(F.transform(again, lambda i: F.get(found, i)["i"])), length)

    def length(at: Column) -> Column:
        own = lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))
        after = F.slice(at, F.lit(2), F.greatest(F.size(at) - 1, F.lit(0)))
        return F.aggregate(F.zip_with(at, after, own), F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) > WINDOW, let(words, covered)).otherwise(F.lit(0))


#: What rules look at. ``words`` and ``text`` are columns of the table being judged.
MEASURES: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.size("words"),
    "word_chars": lambda: F.length(F.translate("text", SPACES, "")),
    "n_symbols": lambda: _count_of(F.col("text"), SYMBOLS),
    "n_dup_lines": lambda: _repeated_lines(F.col("text")),
    "n_repeat_words": lambda: _repeated_words(F.col("words")),
    "n_lines": lambda: F.size(F.split("text", "\n")),
    "n_capitals": lambda: F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", "")),
    "n_letters": lambda: F.length("text") - F.length(F.regexp_replace("text", r"\p{L}+", "")),
}

Measure = Callable[[str], Column]
#: When a document is rejected, from its measures.
RULES: dict[str, Callable[[Measure], Column]] = {
    "too short": lambda m: m("n_words") < 50,
    "repeated phrases": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "odd word length": lambda m: ~m("word_chars").between(2 * m("n_words"), 20 * m("n_words")),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "repeated lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "capitals": lambda m: 2 * m("n_capitals") > m("n_letters"),
    "few letters": lambda m: 2 * m("n_letters") < m("word_chars"),
}


def _measure(table: DataFrame) -> Measure:
    """Measures that the table holds already are read, others worked out on demand."""
    return lambda name: F.col(name) if name in table.columns else MEASURES[name]()


def _seconds(table: DataFrame, rule: Column | None = None) -> tuple[float, int]:
    """How long it takes to read a table and apply a rule to it, the faster of two
    times, and how many rows it rejects."""
    found = F.count_if(F.lit(False) if rule is None else rule)
    best, rejected = float("inf"), 0
    for _ in range(2):
        begun = time.perf_counter()
        rejected = table.agg(found, F.count("words"), F.count("text")).first()[0]
        best = min(best, time.perf_counter() - begun)
    return best, rejected


def _prepared(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    """``doc_id``, ``text``, ``words`` and the measures of the report."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", _words(F.col("text")).alias("words"))
    return rows.select("*", *(MEASURES[name]().alias(name) for name in report))


def order_of_rules(docs: DataFrame, rules: Sequence[str], report: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """``rules`` by the share they reject for their cost, most first, as measured on
    about ``sample_rows`` rows from all over the table. Those that reject none come
    last, cheapest first. Measures in ``report`` are there already and cost nothing."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = materialize(docs.select("doc_id", "text").sample(share, seed=1))
    sample, n = materialize_counted(_prepared(texts.coalesce(1), report))
    if not n:
        return list(rules)
    base, _ = _seconds(sample)
    worth = {}
    for name in rules:
        seconds, rejected = _seconds(sample, RULES[name](_measure(sample)))
        cost = max(seconds - base, 1e-4)
        worth[name] = (-rejected / cost, cost)
    return sorted(rules, key=worth.__getitem__)


def judge(docs: DataFrame, rules: Sequence[str] = tuple(RULES), report: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row for each document: ``doc_id``, the measures named in ``report`` and
    ``rejected_by``, the first rule that it fails (null if it fails none).

    Measures in the report are worked out for every document, others only for those
    that get as far as a rule that needs them. A null text counts as empty. Repeated
    rows and null ids stay, and other columns are ignored. Which of several failed
    rules is named can differ between runs; whether one is doesn't.
    """
    rows = _prepared(docs, report)
    measure = _measure(rows)
    steps = [(RULES[name](measure), F.lit(name)) for name in order_of_rules(docs, rules, report, sample_rows)]
    # A chain of WHENs stops at the first that holds.
    failed = reduce(lambda chain, step: chain.when(*step), steps[1:], F.when(*steps[0])) if steps else F.lit(None).cast("string")
    return rows.select("doc_id", *report, failed.alias("rejected_by"))


REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES = ("too short", "repeated phrases")


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of each of ``documents``, whether it fails one of the two base
    rules, and whether it passes all rules."""
    found = judge(spark.read.parquet(f"{folder}/documents.parquet"), report=REPORT)
    failed = reduce(Column.__or__, [RULES[name](F.col) for name in BASE_RULES])
    return found.select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in REPORT), failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept")
    )
