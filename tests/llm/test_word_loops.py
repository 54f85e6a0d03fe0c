import hashlib
import random
import time

import pytest

from effectlab.llm.word_loops import find_runs, kept_words, loop_digest, looping_runs


def brute(words, least=6):
    """Every maximal stretch, by trying each period from the smallest."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            n = 0
            while i + n < len(words) and words[i + n] == words[i + n - q]:
                n += 1
            start, length = i - q, n + q
            if length >= max(least, 4 * q) and not any(
                all(words[x] == words[x - p] for x in range(start + p, start + length)) for p in range(1, q)
            ):
                runs.append((start, length, q))
            i += n + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def brute_kept(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for size in [*range(12), *(rng.randrange(12, 90) for _ in range(700))]:
        words = []
        while len(words) < size:
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
            words += part * rng.choice((1, 1, 3, 4, 5, 9))
            words = words[: -rng.randrange(1, 4)] if rng.random() < 0.4 else words
        runs = find_runs(words)
        assert runs == brute(words), words
        assert kept_words(words, runs) == brute_kept(words, runs)


def test_time_follows_the_length_of_the_text():
    rng = random.Random(3)
    period = [rng.randrange(9) for _ in range(5_000)]
    texts = {"one word": [0] * 300_000, "two words": [rng.randrange(2) for _ in range(300_000)], "long period": period * 60}
    begun = time.monotonic()
    assert find_runs(texts["one word"]) == [(0, 300_000, 1)]
    assert (0, 300_000, 5_000) in find_runs(texts["long period"])
    assert find_runs(texts["two words"])
    assert time.monotonic() - begun < 60


def test_documents(spark):
    texts = ["so it goes " * 5 + "on", None, "", " \t\n", "a b " * 7, "one two three", "x " * 100_000]
    rows = [(i, t, "runs", 1.0) for i, t in enumerate(texts)] + [(None, "a " * 6, "", None), (0, texts[0], "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, best double").repartition(3)
    found = looping_runs(docs)
    own = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert own == {
        0: ([(0, 15, 3)], "so it goes on"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 7, 1)], "a b"),
        5: ([], "one two three"), 6: ([(0, 100_000, 1)], "x"), None: ([(0, 6, 1)], "a"),
    }
    digest = {r.doc_id: r for r in loop_digest(found).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(digest[0]) == (0, 1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("so it goes on"))
    assert tuple(digest[1]) == (1, 0, None, None, None, None, sha(""), sha(""))
    assert looping_runs(docs.limit(0)).count() == 0
