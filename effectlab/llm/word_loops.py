"""Find and collapse stretches of text that loop, such as a phrase said over and over.

Words are read once, in order. Each earlier occurrence of a word lies on a diagonal,
its distance (lag), and lengthens the match there by one; a match that ends long
enough is a run. Few diagonals are open at a time, whatever the text:

* A run of period ``q`` matches on lag ``q`` for ``3 * q`` words or more. So lags from
  ``2**k`` up to twice that only need to open at every ``2**k``-th word, with the words
  before it counted backwards. That is about one lag a word for each size.
* Inside a run of period ``p``, lags within the reach of its match are either multiples
  of ``p`` or end with it, so none opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_REPEATS = 6, 4

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """The (start, length, period) of all stretches that repeat their smallest period
    ``MIN_REPEATS`` times or more, have ``min_words`` words or more and can't be
    extended, by start and period."""
    runs: list[tuple[int, int, int]] = []
    last: dict = {}
    before: list[int] = []  # the previous place of the same word
    active: dict[int, int] = {}  # words matched so far on each lag
    far = -2 * len(words) - 2

    def ended(at: int, lag: int, matched: int) -> None:
        if matched + lag >= max(min_words, MIN_REPEATS * lag):
            runs.append((at - matched - lag, matched + lag, lag))

    for i, word in enumerate(words):
        period, inside = 0, 0  # of the longest stretch that has repeated so far
        if active:
            for lag in list(active):
                if words[i - lag] == word:
                    active[lag] += 1
                else:
                    ended(i, lag, active.pop(lag))
            inside, period = max(((n, p) for p, n in active.items() if n > p), default=(0, 0))
        j = last.get(word, far)
        last[word] = i
        before.append(j)
        reach = i - 2 * (i & -i)
        while j > reach:
            lag = i - j
            if period < lag <= inside:
                if i - reach <= inside:
                    break
            elif lag not in active:
                n = 1
                while n <= j and words[i - n] == words[j - n]:
                    n += 1
                active[lag] = n
            j = before[j]
        if len(active) > 1:
            for lag in _multiples(active):
                del active[lag]
    for lag, matched in active.items():
        ended(len(words), lag, matched)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _multiples(active: dict[int, int]) -> list[int]:
    """Lags whose stretch lies within that of a smaller lag and is longer than both
    together: they only see the smaller period several times over."""
    repeated = [(p, n) for p, n in active.items() if n > p]
    return [d for d, n in active.items() if any(p < d and n >= p and m + p >= n + d for p, m in repeated)] if repeated else []


def kept_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((s + q, s + n) for s, n, q in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def looping_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each document: ``doc_id``, its looping ``runs`` in words, and
    ``collapsed``, the text with each run cut to its first period and one space
    between words.

    A null or blank text has no words and no runs. Repeated rows stay repeated, null
    ids stay null and other columns are ignored. Every whole text is read by one task
    in time proportional to its length, so there is no shuffle.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                # Splitting bytes takes the ASCII white space only.
                words = (text.as_py() or "").encode().split()
                own = find_runs(words, min_words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                texts.append(b" ".join(kept_words(words, own)).decode())
            columns = [batch.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(found, SCHEMA)


def loop_digest(found: DataFrame) -> DataFrame:
    """The result of ``looping_runs`` in figures: the number of runs, the longest one
    (the first of equals) with its ``exponent_milli`` (thousandths of a repeat), and
    hashes of the list of runs and of the collapsed text."""
    order = lambda x: F.struct((-x["length"]).alias("n"), x["start"].alias("start"), x["period"].alias("period"))
    best = F.array_min(F.transform("runs", order))
    listed = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", best.alias("best"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.n")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000L * -best.n div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
