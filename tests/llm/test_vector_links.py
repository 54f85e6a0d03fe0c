import os

import numpy as np
import pytest

from effectlab.llm import vector_links

VECTORS = "vec_id long, embedding array<float>, n string, rep long"


def brute(ids, vectors):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(linked, least[None, :], 2**62).min(axis=1))
        if (new == least).all():
            return dict(zip(ids, zip(linked.sum(axis=1).tolist(), least.tolist())))
        least = new


@pytest.mark.parametrize("chunk", [1000, 20])
def test_links_and_groups(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 64))
    near = base[:1] + rng.normal(size=(150, 64)) * 0.1
    vectors = np.concatenate([base, near, base[1:60] + rng.normal(size=(59, 64)) * 0.12, np.repeat(base[5:6], 40, axis=0)]).astype("f4")
    ids = rng.permutation(len(vectors)).tolist()
    odd = [(9001, None), (9002, [0.0] * 64), (9003, [float("nan")] * 64), (9004, [None] * 64), (9005, []), (9006, [1.0] * 3), (9007, [float("inf")] * 64)]
    rows = [(i, v.tolist(), "x", 1) for i, v in zip(ids, vectors)] + [(i, v, "x", 1) for i, v in odd]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    for i, _ in odd:
        assert found.pop(i) == (0, i, True)
    expected = brute(ids, vectors)
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(x[0] for x in found.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert sum(found[i][1] == c for i, (_, c) in expected.items()) >= 0.98 * len(found)
    assert all(kept == (i == c) for i, (_, c, kept) in found.items())


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    expected = brute([r.vec_id for r in rows], [r.embedding for r in rows])
    found = {r.vec_id: r.n_links for r in vector_links.linked_embeddings(spark, folder).collect()}
    assert all(found[i] <= n for i, (n, _) in expected.items())
    assert sum(found.values()) >= 0.95 * sum(n for n, _ in expected.values())


@pytest.mark.parametrize("n, shift", [(50_000, 0), (1_000_000, 0), (1_000_000, 1), (100_000_000, 0)])
def test_pairs_from_the_threshold_on_meet_however_many_vectors(n, shift):
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rng = np.random.default_rng(3)
    common = shift * unit(rng.normal(size=(1, 64)))
    sample, a = (unit(unit(rng.normal(size=(5_000, 64))) + common) for _ in range(2))
    codes = vector_links.learn_codes(sample, n, 0.95)
    for cosine in (0.95, 0.96, 0.97):
        off = rng.normal(size=a.shape)
        off = unit(off - (off * a).sum(axis=1, keepdims=True) * a)
        differ = codes.of(a) ^ codes.of(cosine * a + (1 - cosine**2) ** 0.5 * off)
        met = np.any([differ[:, turn] & np.uint64(mask) == 0 for turn, mask in codes.tables], axis=0)
        assert met.mean() >= 0.97


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_links.link_vectors(spark.createDataFrame([(1, None, "x", 1)], VECTORS)).count() == 1


def test_vectors_link_within_each_size(spark):
    rng, rows, expected = np.random.default_rng(6), [], {}
    for first, size in ((0, 32), (1_000, 12), (2_000, 2)):
        base = rng.normal(size=(80, size))
        vectors = np.concatenate([base, base[:40] + rng.normal(size=(40, size)) * 0.02]).astype("f4")
        ids = list(range(first, first + len(vectors)))
        rows += [(i, v.tolist(), "x", 1) for i, v in zip(ids, vectors)]
        expected |= brute(ids, vectors)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found == expected
