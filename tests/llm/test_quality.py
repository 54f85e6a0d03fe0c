import os
import random
import zlib

import pyarrow as pa
import pytest

from effectlab.llm import quality

DOCS = "doc_id long, text string, quality string, quality_score string"


def made_up(n, seed=1):
    """Good rows are prose of varied words, bad ones are marked or repeated words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "re", "ti", "on", "the", "er"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(60)]
        bad = rng.random() < 0.3
        rows.append((i, " ".join(f"{w}###" for w in words) if bad else " ".join(words), int(not bad)))
    return rows


def test_held_out_rows_are_classified():
    rows = made_up(900)
    model = quality.train([r[1] for r in rows[:600]], [r[2] for r in rows[:600]])
    scores = model.scores(pa.array([r[1] for r in rows[600:]]))
    assert sum((s >= quality.THRESHOLD) == r[2] for s, r in zip(scores, rows[600:])) >= 295


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1, 1], 0.999), ([0], 0.001)])
def test_training_without_both_classes(labels, score):
    model = quality.train(["a b"] * len(labels), labels)
    assert model.scores(pa.array(["a", None, ""])).tolist() == pytest.approx([score] * 3)


def test_scores_of_a_folder(spark, tmp_path):
    rows = made_up(400)
    odd = [(1000, None), (1001, ""), (1002, "x"), (1003, "né " * 60_000), (1003, "né " * 60_000)]
    docs = [(k, t, "no", "no") for k, t, _ in rows] + [(k, t, None, None) for k, t in odd]
    spark.createDataFrame(docs, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, y if k % 7 else None, "x") for k, _, y in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, text string").write.parquet(str(tmp_path / "labels.parquet"))
    found = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert len({r.score for r in found if r.doc_id in (1000, 1001)}) == 1
    truth = {k: y for k, _, y in rows}
    known = [r for r in found if r.held_out and r.doc_id in truth]
    assert sum(truth[r.doc_id] == r.predicted for r in known) >= 0.95 * len(known)


def test_held_out_accuracy_on_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(labels[r.doc_id] == r.predicted for r in found) >= 0.97 * len(found)
