"""Positional inverted index of a corpus, and search for benchmark passages.

The index is divided by documents: each row of its Parquet files holds the
postings of all words of a block of documents, sorted by word. A phrase is found
by shifting the position lists of its words to a common start and intersecting
them, rarest first; most phrases end at a word that a block doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.words import batches_of, words_of
from effectlab.session import output_folder

WINDOW = 10
# Positions within a block take the low bits of a sort key, word hashes the rest.
POSITION_BITS = 24
NEAR_TERMS, NEAR_SPAN = 5, 60
ITEM_BLOCK_BYTES = 32_000_000

OVERLAP = 2 * NEAR_SPAN  # words that blocks of one text share

# Blocks that continue a long text name the one it begins in and the words before them.
INDEX_SCHEMA = "block long, owner long, offset int, keys array<bigint>, lengths array<int>, terms binary, ends binary, positions binary"


def _parts(per_text: np.ndarray, most: int) -> Iterator[tuple[int, int, int, int]]:
    """Texts (first and last, exclusive) and their words that fit into one block. If
    they don't, each text has blocks of its own, and a very long one has several, which
    share enough words for every passage to lie in one of them whole."""
    if per_text.sum() + len(per_text) <= most:
        yield 0, len(per_text), 0, int(per_text.sum())
        return
    ends = np.cumsum(per_text)
    for text, (end, n) in enumerate(zip(ends.tolist(), per_text.tolist())):
        for at in range(end - n, max(end - OVERLAP, end - n + 1), most - 1 - OVERLAP):
            yield text, text + 1, at, min(at + most - 1, end)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", most: int = 1 << POSITION_BITS) -> None:
    """Index every word of every whole text into the new folder ``path``, up to ``most``
    words in a block. A null text has no words; a repeated row is a document of its own."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in batches_of(batch.column(1)):
                words = words_of(batch.column(1).slice(start, end - start))
                keys, begins = batch.column(0).slice(start, end - start).to_pylist(), np.cumsum(words.per_text) - words.per_text
                for text, last, a, b in _parts(words.per_text, most):
                    offset = a - int(begins[text])
                    if not offset:
                        owner = block
                    # A free position after each document keeps phrases inside it.
                    place = (np.arange(b - a) + words.text[a:b] - text).astype(np.uint64)
                    low = np.uint64((1 << POSITION_BITS) - 1)
                    order = np.sort((words.hash[a:b] & ~low) | place)
                    terms, first = np.unique(order & ~low, return_index=True)
                    positions = (order & low).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "block": pa.array([block], pa.int64()),
                            "owner": pa.array([owner], pa.int64()),
                            "offset": pa.array([offset], pa.int32()),
                            "keys": pa.array([keys[text:last]], pa.list_(pa.int64())),
                            "lengths": pa.array([words.per_text[text:last].tolist()], pa.list_(pa.int32())),
                            "terms": pa.array([terms.astype("<u8").tobytes()], pa.binary()),
                            "ends": pa.array([np.append(first[1:], len(order)).astype("<u4").tobytes()], pa.binary()),
                            "positions": pa.array([positions.tobytes()], pa.binary()),
                        }
                    )
                    block += 1

    docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(blocks, INDEX_SCHEMA).write.parquet(path)


class Postings:
    """The sorted position lists of one block."""

    def __init__(self, row: dict):
        self._terms = np.frombuffer(row["terms"], "<u8")
        self._ends = np.frombuffer(row["ends"], "<u4").astype(np.int64)
        self._raw = np.frombuffer(row["positions"], np.uint8).reshape(-1, 3)
        self.starts = np.cumsum(row["lengths"]) - row["lengths"] + np.arange(len(row["lengths"]))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word hash, its place among the block's terms and its number
        of occurrences."""
        terms = terms & ~np.uint64((1 << POSITION_BITS) - 1)
        place = np.minimum(np.searchsorted(self._terms, terms), max(0, len(self._terms) - 1))
        if not len(self._terms):
            return place, np.zeros(len(terms), np.int64)
        counts = np.diff(self._ends, prepend=0)[place]
        return place, np.where(self._terms[place] == terms, counts, 0)

    def positions(self, place: int) -> np.ndarray:
        raw = self._raw[self._ends[place - 1] if place else 0 : self._ends[place]].astype(np.int64)
        return raw[:, 0] | raw[:, 1] << 8 | raw[:, 2] << 16

    def phrase(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Where the words at ``places`` follow each other."""
        found = None
        for i in np.argsort(counts, kind="stable"):
            starts = self.positions(places[i]) - i
            found = starts if found is None else found[_holds(starts, found)]
            if not len(found):
                break
        return found

    def near(self, places: np.ndarray, counts: np.ndarray, span: int) -> np.ndarray:
        """Positions of the rarest word with all the others within ``span``
        words of it in the same document."""
        order = np.argsort(counts, kind="stable")
        found = self.positions(places[order[0]])
        doc = np.searchsorted(self.starts, found, "right")
        low = np.maximum(found - span, self.starts[doc - 1])
        high = np.minimum(found + span, np.append(self.starts[1:] - 1, 1 << POSITION_BITS)[doc - 1])
        keep = np.ones(len(found), bool)
        for i in order[1:]:
            other = self.positions(places[i])
            keep &= np.searchsorted(other, low) < np.searchsorted(other, high, "right")
        return found[keep]


def _holds(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return values[place] == wanted


class Phrases:
    """The windows of a set of items: all runs of ``window`` words, or all words
    of a shorter item."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int = WINDOW):
        words = words_of(pa.array(texts, pa.string()))
        self.names = names
        self.windows: list[tuple[int, np.ndarray]] = []
        self.terms, index = np.unique(words.hash, return_inverse=True)
        first = 0
        self.items = []
        for item, n in enumerate(words.per_text):
            own = index[first : first + n]
            self.items.append(np.unique(own))
            for i in range(max(min(n, 1), n - window + 1)):
                self.windows.append((item, own[i : i + window]))
            first += n

    def search(self, postings: Postings) -> tuple[dict[int, list], dict[int, set], dict[int, set]]:
        """By document of the block: hit (start, end) word ranges, items with an
        exact window, and items whose rarest words stand near each other."""
        place, count = postings.find(self.terms)
        spans: dict[int, list] = {}
        items: dict[int, set] = {}
        near: dict[int, set] = {}
        doc_of = lambda at: np.searchsorted(postings.starts, at, "right") - 1
        for item, own in self.windows:
            if (count[own] > 0).all():
                for at in postings.phrase(place[own], count[own]):
                    doc = int(doc_of(at))
                    start = int(at - postings.starts[doc])
                    spans.setdefault(doc, []).append((start, start + len(own)))
                    items.setdefault(doc, set()).add(self.names[item])
        for item, own in enumerate(self.items):
            own = own[np.argsort(count[own], kind="stable")[:NEAR_TERMS]]
            if len(own) == NEAR_TERMS and (count[own] > 0).all():
                for doc in doc_of(postings.near(place[own], count[own], NEAR_SPAN)):
                    near.setdefault(int(doc), set()).add(self.names[item])
        return spans, items, near


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks_of_items(items: DataFrame, id_col: str, text_col: str) -> Iterator[Phrases]:
    """The items in blocks of bounded size, however many there are."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + 2 * size // ITEM_BLOCK_BYTES
    for k in range(n):
        own = rows.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        if own:
            yield Phrases([r.id for r in own], [r.text for r in own])


def search_index(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row for each indexed document: ``doc_id``, ``n_words``, ``spans`` (word
    ranges covered by windows of items, end exclusive), ``items`` (ids of items
    with exact windows, as strings) and ``near`` (ids of items of which the five
    rarest words stand within 60 words).

    An item with a null or wordless text matches nothing, a null item id is not
    listed though its words are hit, and repeated ids are listed once.
    """
    spark = index.sparkSession
    found = None
    for phrases in _blocks_of_items(items, id_col, text_col):
        sent = spark.sparkContext.broadcast(phrases)

        def matches(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    spans, items, near = sent.value.search(Postings(row))
                    docs = sorted(spans.keys() | near.keys())
                    listed = lambda by: [sorted(x for x in by.get(d, ()) if x is not None) for d in docs]
                    ranges = [[{"start": a + row["offset"], "end": b + row["offset"]} for a, b in _merged(spans.get(d, []))] for d in docs]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "block": pa.array([row["owner"]] * len(docs), pa.int64()),
                            "place": pa.array(docs, pa.int32()),
                            "spans": pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            "items": pa.array(listed(items), pa.list_(pa.string())),
                            "near": pa.array(listed(near), pa.list_(pa.string())),
                        }
                    )

        own = index.mapInArrow(
            matches, "block long, place int, spans array<struct<start:int,end:int>>, items array<string>, near array<string>"
        )
        found = own if found is None else found.unionByName(own)
    docs = index.filter("owner = block").select("block", F.posexplode(F.arrays_zip("keys", "lengths")).alias("place", "doc"))
    docs = docs.select("block", "place", F.col("doc.keys").alias("doc_id"), F.col("doc.lengths").cast("long").alias("n_words"))
    if found is None:
        none = "array()"
        return docs.select(
            "doc_id", "n_words", F.expr(f"CAST({none} AS array<struct<start:int,end:int>>)").alias("spans"),
            F.expr(f"CAST({none} AS array<string>)").alias("items"), F.expr(f"CAST({none} AS array<string>)").alias("near"),
        )
    whole = found.groupBy("block", "place").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near"))
    )
    return docs.join(whole, ["block", "place"], "left").select(
        "doc_id", "n_words", *(F.coalesce(c, F.array()).alias(c) for c in ("spans", "items", "near"))
    )


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Index ``docs`` and find ``items`` in them (see ``search_index``)."""
    spark = docs.sparkSession
    path = output_folder(spark, "phrase-index")
    write_index(docs, path, id_col)
    return search_index(spark.read.schema(INDEX_SCHEMA).parquet(path), items)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each of ``documents``, how many of its words lie in passages of
    ``benchmark`` and which items they come from."""
    found = contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(covered).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size(F.array_except("near", "items")).cast("long").alias("n_near_items"),
    )
