"""Group spelling variants: words that differ from a much more common one by a letter.

Words are arranged in a trie by how many letters of a first group they have, then of
a second group, and so on. One inserted letter gives a surplus of one in some group, a
deleted one a deficit of one, and a replaced one at most both. So the search goes down
the trie with a budget of one surplus and one deficit, and compares the words that it
reaches letter by letter.

The counts of the first groups name the subtrees that are dealt out to tasks. Each
word is kept in one of them and looked up in all that its budget reaches. The larger the
vocabulary, the more groups name a subtree. Subtrees that stay large are divided among
several tasks, so no task follows the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.words import batches_of
from effectlab.session import materialize, shuffle_partitions

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT, RATIO = 5, 3, 2
GROUPS = 12  # a letter's group is its code point modulo this
TOPS = range(3, 9)  # how many groups can name a subtree
SUBTREE = 10_000  # words; larger ones are divided
LEAF = 16  # words from which on a branch is divided by further groups
PART = ("subtree", "i", "j")
WIDTH = 24  # letters up to which words are compared as arrays
HELD = 1_000_000  # distinct words that a task counts before it hands them on


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words of at least
    ``min_letters`` letters that occur ``min_count`` times or more. A-Z are counted as
    a-z. Null texts have no words; repeated rows count as often as they occur."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in seen.items() if len(w) >= min_letters}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for start, end in batches_of(batch.column(0)):
                for text in batch.column(0).slice(start, end - start):
                    # Lower-casing bytes changes ASCII letters only.
                    seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > HELD:
                    yield rows()
        yield rows()

    found = docs.select(text_col).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row for each word: how many letters of each group it has."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") % GROUPS
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


class Letters:
    """Words as rows of code points, from the front and from the back."""

    def __init__(self, words: list[str]):
        self.words, self.size = words, np.fromiter(map(len, words), np.int64, len(words))
        self.front, self.back = (
            np.array(list(x), f"<U{WIDTH}").view("<u4").reshape(-1, WIDTH) for x in (words, (w[::-1] for w in words))
        )
        # One edit leaves the first two or the last two letters as they are.
        self.ends = np.stack([np.ascontiguousarray(x[:, :2]).view("<u8")[:, 0] for x in (self.front, self.back)], axis=1)

    def one_edit(self, own: np.ndarray, other: Letters, its: np.ndarray) -> np.ndarray:
        """``one_edit`` of the pairs of ``own`` places here and ``its`` places there."""
        n, m = self.size[own], other.size[its]
        shared = []
        for x, y in ((self.front, other.front), (self.back, other.back)):
            differ = x[own] != y[its]
            shared.append(np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH), np.minimum(n, m)))
        found = (abs(n - m) <= 1) & (shared[0] + shared[1] >= np.maximum(n, m) - 1) & ((n != m) | (shared[0] < n))
        for i in np.flatnonzero(np.maximum(n, m) > WIDTH):
            found[i] = one_edit(self.words[own[i]], other.words[its[i]])
        return found


class CountTrie:
    """Words by their letter counts. A node is a range of the sorted counts."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words)
        self._order = np.lexsort(counts.T[::-1])
        self._counts, self._kept = counts[self._order], Letters([words[i] for i in self._order])

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that are one edit apart, by their places in
        the lists given."""
        self._asked, self._wanted = Letters(queries), letter_counts(queries)
        self._found = [np.zeros((2, 0), np.int64)]
        if len(self._order) and queries:
            self._descend(0, len(self._order), 0, np.arange(len(queries)), np.zeros((2, len(queries)), np.int32))
        q, w = np.concatenate(self._found, axis=1)
        return q, self._order[w]

    def _descend(self, low: int, high: int, level: int, queries: np.ndarray, spent: np.ndarray) -> None:
        """Depth-first search below a node for all queries that reach it. ``spent``
        holds the surplus and the deficit of each so far."""
        if level == GROUPS or high - low <= LEAF:
            return self._verify(low, high, level, queries, spent)
        counts = self._counts[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]
        for a, b in zip(cuts, cuts[1:]):
            more = counts[a] - self._wanted[queries, level]
            now = spent + np.maximum([more, -more], 0)
            left = (now <= 1).all(axis=0)
            if left.any():
                self._descend(low + a, low + b, level + 1, queries[left], now[:, left])

    def _verify(self, low: int, high: int, level: int, queries: np.ndarray, spent: np.ndarray) -> None:
        if high - low > LEAF:
            q, w = np.array(list(self._by_halves(low, high, queries)), np.int64).reshape(-1, 2).T
        else:
            more = self._counts[low:high, level:] - self._wanted[queries, None, level:]
            fits = np.maximum(more, 0).sum(axis=2) + spent[0, :, None] <= 1
            fits &= np.maximum(-more, 0).sum(axis=2) + spent[1, :, None] <= 1
            fits &= (self._asked.ends[queries, None] == self._kept.ends[low:high]).any(axis=2)
            q, w = np.nonzero(fits)
            q, w = queries[q], w + low
        near = self._asked.one_edit(q, self._kept, w)
        self._found.append(np.stack([q[near], w[near]]))

    def _by_halves(self, low: int, high: int, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Candidates among many words with the same counts, which have one length:
        one edit leaves the first half or the last half as it is."""
        words = self._kept.words
        half = max(1, (len(words[low]) - 1) // 2)
        heads: dict[str, list[int]] = {}
        tails: dict[str, list[int]] = {}
        for w in range(low, high):
            heads.setdefault(words[w][:half], []).append(w)
            tails.setdefault(words[w][-half:], []).append(w)
        for q in queries.tolist():
            word = self._asked.words[q]
            for w in {*heads.get(word[:half], ()), *tails.get(word[-half:], ())}:
                yield q, w


def _steps(top: int) -> list[np.ndarray]:
    """The changes of the first ``top`` counts that the budget allows."""
    unit = np.eye(top, dtype=np.int64)
    return [np.zeros(top, np.int64), *unit, *-unit, *(a - b for a in unit for b in unit if (a != b).any())]


def _names(counts: np.ndarray) -> np.ndarray:
    """A number for each row of counts. Rows that one budget reaches never share one;
    others may if words have very many letters of a kind, which does no harm."""
    return counts @ np.array([1 << 7 * i for i in range(counts.shape[1])])


def _choose_top(words: DataFrame) -> int:
    """The number of groups to name subtrees by, so that the fewest copies of words
    are dealt out."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist()).astype(np.int64)
            for top in TOPS:
                names, n = np.unique(_names(counts[:, :top]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([top] * len(n), pa.int32()), pa.array(names), pa.array(n)], ["top", "subtree", "n"])

    found = words.select("word").mapInArrow(sizes, "top int, subtree long, n long").groupBy("top", "subtree").agg(F.sum("n").alias("n"))
    copies = found.groupBy("top").agg(F.sum(F.col("n") * F.ceil(F.col("n") / SUBTREE)).alias("n")).collect()
    return min(((r.n * len(_steps(r.top)), r.top) for r in copies), default=(0, TOPS[0]))[1]


def _deal(words: DataFrame, top: int) -> DataFrame:
    """Each word once to keep, and once for every subtree to look it up in."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _steps(top)
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist())[:, :top].astype(np.int64)
            for query, step in chain([(False, steps[0])], ((True, s) for s in steps)):
                to = counts + step
                real = (to >= 0).all(axis=1)
                columns = [pa.array(_names(to[real])), pa.array([query] * int(real.sum()), pa.bool_()), *(c.filter(pa.array(real)) for c in batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["subtree", "query", "word", "n"])

    return words.mapInArrow(dealt, "subtree long, query boolean, word string, n long")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the parts of subtrees, each of which comes as rows in a row."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        place = np.stack([rest[c].to_numpy() for c in PART])
        cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield _matches(rest.slice(a, b - a))
        rest = rest.slice(cuts[-1])
    if rest is not None:
        yield _matches(rest)


def _matches(table: pa.Table) -> pa.RecordBatch:
    """For each word looked up: how many words are near and the most frequent one."""
    asked = table["query"].to_numpy()
    words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    kept, queries = words[~asked].tolist(), words[asked].tolist()
    q, w = CountTrie(kept).near(queries)
    best: dict[int, tuple[int, str]] = {}
    for a, count, word in zip(q.tolist(), (-n[~asked][w]).tolist(), words[~asked][w].tolist()):
        if a not in best or (count, word) < best[a]:
            best[a] = count, word
    near = np.bincount(q, minlength=len(queries))
    rows = {
        "word": [queries[a] for a in best], "near": [int(near[a]) for a in best],
        "less": [c for c, _ in best.values()], "form": [x for _, x in best.values()],
    }
    return pa.RecordBatch.from_pydict(rows, pa.schema([("word", pa.string()), ("near", pa.int64()), ("less", pa.int64()), ("form", pa.string())]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (``word``, ``n``; each word once) with ``n_near``, the number of
    words one edit away, and ``near``, the most frequent of them with its count (a
    struct of ``form`` and ``n``, the first in order if several are as frequent)."""
    words = materialize(vocabulary.select("word", "n"))
    dealt = _deal(words, _choose_top(words))
    parts = dealt.filter("NOT query").groupBy("subtree").agg(F.ceil(F.count(F.lit(1)) / SUBTREE).cast("int").alias("parts"))
    dealt = dealt.join(parts, "subtree").withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(
        "subtree", F.when(F.col("query"), F.col("other")).otherwise(F.col("own")).alias("i"),
        F.when(F.col("query"), F.col("own")).otherwise(F.col("other")).alias("j"), "query", "word", "n",
    )
    parts = dealt.repartition(shuffle_partitions(words.sparkSession), *PART).sortWithinPartitions(*PART)
    found = parts.mapInArrow(_search, "word string, near long, less long, form string")
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    best = F.when(F.col("best").isNotNull(), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("n")))
    return words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), best.alias("near"))


def group_spellings(vocabulary: DataFrame, ratio: float = RATIO) -> DataFrame:
    """One row for each word of ``vocabulary``: ``word``, ``form`` (the most frequent
    word one edit away, if it is at least ``ratio`` times as frequent), ``root`` (where
    forms lead in the end, the word itself if it has none), ``n``, ``n_near`` and
    ``form_n``. An empty vocabulary gives no rows."""
    taken = F.col("near.n") >= ratio * F.col("n")
    forms = near_words(vocabulary).select(
        "word", F.when(taken, F.col("near.form")).alias("form"), "n", "n_near", F.when(taken, F.col("near.n")).alias("form_n")
    )
    forms = materialize(forms)
    # Each step doubles how far the roots look ahead; counts double with every form.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
