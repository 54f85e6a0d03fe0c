import hashlib
import random
import re

import pytest

from effectlab.llm import phrase_index

DOCS = "doc_id long, text string, block long, items string"
ITEMS = "item_id long, text string, doc_id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, size=10):
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for name, passage in items:
            of = words(passage)
            for i in range(max(min(len(of), 1), len(of) - size + 1)):
                w = of[i : i + size]
                for j in range(len(own) - len(w) + 1):
                    if own[j : j + len(w)] == w:
                        hit.update(range(j, j + len(w)))
                        found.add(str(name))
        out.append((key, len(own), len(hit), len(found), ",".join(sorted(found))))
    return sorted(out)


# Made-up texts: passages across documents, repeated rows, odd marks.
LONG = " ".join(f"w{i}" for i in range(40))
CASES = [
    (1, LONG), (2, "Start " + " ".join(f"W{i}," for i in range(5, 17)) + " end"), (3, "w0 w1 w2 w3 w4"), (4, "w5 w6 w7 w8 w9 w10"),
    (5, None), (6, ""), (7, "short  ITEM here, short-item"), (7, "short  ITEM here, short-item"), (8, "é" * 5000 + " Été w1"),
    (9, (LONG + " x ") * 300), (10, " ".join(reversed(LONG.split()))), (11, "été"),
]
PASSAGES = [(1, LONG), (2, "short item"), (3, None), (4, "..."), (10, "ÉTÉ"), (10, "Été"), (5, "absent words only"), (2, "short item")]


def test_matches_equal_brute_force(spark, tmp_path):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in CASES], DOCS).repartition(3)
    items = spark.createDataFrame([(k, t, "x") for k, t in PASSAGES], ITEMS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = phrase_index.contaminated_documents(spark, str(tmp_path)).collect()
    expected = brute(CASES, PASSAGES)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found) == sorted(
        (k, n, h, i, sha(s)) for k, n, h, i, s in expected
    )
    assert all(r.contaminated == (r.n_hit > 0) for r in found)
    assert {r.doc_id for r in found if r.n_near_items} == {10}


@pytest.mark.parametrize("which", ["docs", "items"])
def test_empty_tables(spark, which):
    docs = spark.createDataFrame([] if which == "docs" else [(1, "a b", 1, "x")], DOCS)
    items = spark.createDataFrame([] if which == "items" else [(1, "a b", "x")], ITEMS)
    found = phrase_index.contamination(docs, items).collect()
    assert len(found) == (which == "items") and all(not r.spans for r in found)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_BYTES", 50)
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in CASES[:8]], DOCS)
    items = spark.createDataFrame([(k, t, "x") for k, t in PASSAGES], ITEMS)
    found = phrase_index.contamination(docs, items).collect()
    assert sorted((r.doc_id, ",".join(r["items"])) for r in found) == [(k, s) for k, _, _, _, s in brute(CASES[:8], PASSAGES)]


@pytest.mark.parametrize("most", [200, 300, 1_000])
def test_long_texts_lie_in_several_blocks(spark, tmp_path, most):
    rng = random.Random(most)
    words = [f"w{rng.randrange(9_000)}" for _ in range(2_500)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "short text"), (3, None), (4, " ".join(words[:150]))], "doc_id long, text string").coalesce(1)
    items = [(str(a), " ".join(words[a : a + 30])) for a in range(0, 2_470, 45)]
    phrase_index.write_index(docs, str(tmp_path / "split"), most=most)
    phrase_index.write_index(docs, str(tmp_path / "whole"))
    assert spark.read.parquet(str(tmp_path / "split")).count() > 3
    found = []
    for name in ("split", "whole"):
        index = spark.read.schema(phrase_index.INDEX_SCHEMA).parquet(str(tmp_path / name))
        rows = phrase_index.search_index(index, spark.createDataFrame(items, "item_id string, text string")).collect()
        covered = lambda r: {i for s in r.spans for i in range(s.start, s.end)}
        found.append({r.doc_id: (r.n_words, covered(r), r["items"]) for r in rows})
    assert found[0] == found[1] and len(found[0][1][2]) == len(items)
