import random

import pytest

from effectlab.llm import line_runs
from effectlab.llm.line_runs import remove_repeated_lines

DOCS = "doc_id long, text string, n_lines string, removed long, pos int, version int"


def brute(docs, least):
    """Mark every line in a run of enough words that also starts earlier."""
    lines = {k: t.split("\n") for k, t in docs if t is not None}
    starts = sorted((k, i) for k, own in lines.items() for i in range(len(own)))
    gone = {k: set() for k in lines}
    for n, (k, i) in enumerate(starts):
        for j, at in starts[:n]:
            m = words = 0
            while i + m < len(lines[k]) and at + m < len(lines[j]) and lines[k][i + m] == lines[j][at + m]:
                words += lines[k][i + m].count(" ") + 1
                m += 1
            if words >= least:
                gone[k].update(range(i, i + m))
    return {k: ("\n".join(x for i, x in enumerate(own) if i not in gone[k]), len(own), len(gone[k])) for k, own in lines.items()}


def run(spark, docs, least):
    table = spark.createDataFrame([(k, t, "x", 1, 2, 3) for k, t in docs], DOCS).repartition(3)
    return remove_repeated_lines(table, least).collect()


@pytest.mark.parametrize("least, most", [(1, 10_000), (4, 20), (10, 10_000), (10, 1)])
def test_removed_lines_equal_brute_force(spark, monkeypatch, least, most):
    monkeypatch.setattr(line_runs, "MOST", most)
    rng = random.Random(least)
    pool = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(1, 7))) for _ in range(12)] + [""]
    docs = [(k, "\n".join(rng.choice(pool) if rng.random() < 0.85 else f"own {k} {i}" for i in range(rng.randrange(1, 14)))) for k in range(40)]
    docs += [(100, docs[3][1]), (101, docs[3][1] + "\nmore"), (102, None), (103, ""), (104, "\n\n"), (105, "long " * 50_000)]
    expected = brute(docs, least)
    found = {r.doc_id: (r.text, r.n_lines_, r.n_removed) for r in run(spark, docs, least)}
    assert found.pop(102) == (None, 0, 0)
    assert found == expected


def test_equal_rows_and_no_rows(spark):
    line = "one two three four five six seven eight nine ten"
    found = run(spark, [(1, line), (1, line), (2, line), (None, line)], 10)
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, line), (1, line), (1, line), (2, "")]
    assert run(spark, [], 10) == []


def test_short_lines_of_many_documents(spark):
    nine, rare = "one two three four five six seven eight nine", "held by a few"
    docs = [(k, f"own {k}\n{nine}\nmore {k}\n\nlast {k}" + f"\n{rare}" * (k < 49)) for k in range(60)]
    found = {r.doc_id: r.text for r in run(spark, docs, 10)}
    assert found == {k: t if k == 0 else t.replace(f"{nine}\n", "") for k, t in docs}


def test_long_lines_without_spaces(spark):
    long, short = "这一行文字没有空格但是它很长所以应该算作重复", "这一行很短"
    docs = [(k, f"own {k}\n{long}\nmore {k}\n{short}") for k in range(3)]
    found = {r.doc_id: r.text for r in run(spark, docs, 10)}
    assert found == {k: t if k == 0 else t.replace(f"{long}\n", "") for k, t in docs}
