import random
import re
import time
from collections import Counter

import pytest

from effectlab.llm import spelling as s


def edits(word, letters):
    """Every string one edit away."""
    cut = [word[:i] + word[i + 1 :] for i in range(len(word))]
    new = [word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in letters]
    return {*cut, *new} - {word}


def brute(n):
    letters = set("".join(n))
    near = {w: edits(w, letters) & n.keys() for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnopqrstuvwxyz"])
def test_groups_equal_brute_force(spark, monkeypatch, letters):
    monkeypatch.setattr(s, "SUBTREE", 40)
    rng = random.Random(len(letters))
    n = {"".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))): rng.choice((1, 2, 3, 5, 8, 20, 90)) for _ in range(400)}
    for w in list(n)[:200]:
        n.setdefault(rng.choice(sorted(edits(w, letters))), rng.randrange(1, 60))
    table = spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n long, form string").repartition(5)
    found = s.group_spellings(table).collect()
    assert len(found) == len(n)
    assert {r.word: tuple(r)[1:] for r in found} == brute(n)


def test_words_of_whole_texts(spark):
    texts = ["Letters, LETTERS letters! Éclair éclair", None, "", "letters" * 9_000, "naïve naïve naïve can't can't can't", "Éclair " * 3 + "abcd " * 50]
    docs = spark.createDataFrame([(t, 5, "n") for t in texts], "text string, n int, word string").repartition(3)
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    found = {r.word: r.n for r in s.count_words(docs).collect()}
    assert found == {w: c for w, c in seen.items() if c >= 3 and len(w) >= 5} == {"letters": 3, "naïve": 3, "Éclair": 4}
    assert s.group_spellings(s.count_words(docs.limit(0))).count() == 0


def test_many_words_with_the_same_letter_counts():
    rng = random.Random(4)
    words = sorted({"".join(rng.sample("aaaaaaaabbbbbbbbcccc", 20)) for _ in range(20_000)})
    begun = time.monotonic()
    q, w = s.CountTrie(words).near(words[:5_000])
    assert all(s.one_edit(words[a], words[b]) for a, b in zip(q, w))
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("a, b, near", [("abc", "abc", False), ("abc", "ab", True), ("abc", "xabc", True), ("abc", "axc", True), ("abc", "acb", False), ("abc", "a", False)])
def test_one_edit(a, b, near):
    assert s.one_edit(a, b) == s.one_edit(b, a) == near
