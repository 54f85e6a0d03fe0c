import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from effectlab.llm import simhash
from effectlab.llm.components import connected

DOCS = "doc_id long, text string, print string, component string"


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


@pytest.mark.parametrize("text", ["", " \n", "One", "One two", "ÀB cd\x0bEF  gh ij", "a b c " * 50, "x\xa0y z\x1fq w e r"])
def test_fingerprints_of_odd_texts(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, x) for x in range(1001, 1100)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)] + [(5, 5), (7, 6)]
    found = connected(spark.createDataFrame(edges, "a long, b long"))
    least = components({x for e in edges for x in e}, edges)
    touched = {x for a, b in edges if a != b for x in (a, b)}
    assert sorted(map(tuple, found.collect())) == sorted((n, least[n]) for n in touched)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bucket", [32, 2])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, bits, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0}
    for p in list(prints)[:20]:
        for _ in range(12):
            prints.add(p := p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    found = simhash.close_pairs(spark.createDataFrame(signed, "print long"), bits)
    found = [(r.a % 2**64, r.b % 2**64) for r in found.collect()]
    assert all(0 < (a ^ b).bit_count() <= bits for a, b in found)
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits]
    assert components(prints, found) == components(prints, close)


def test_groups_of_documents(spark, tmp_path):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [(9, base), (4, base.upper()), (6, base + " tail"), (7, None), (3, ""), (8, "other words here"), (8, "other words here"), (1, "é " * 40_000)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = simhash.document_groups(spark, str(tmp_path)).collect()
    prints = {k: plain_fingerprint(t) for k, t in texts}
    close = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    least = components(prints, close)
    assert sorted(map(tuple, found)) == sorted((k, f"{prints[k]:016x}", least[k]) for k, _ in texts)
    assert simhash.near_duplicates(docs.filter(F.lit(False))).count() == 0
