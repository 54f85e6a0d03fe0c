import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectlab.llm import repeated_bytes as rb
from effectlab.llm.suffixes import repeats, suffix_array

DOCS = "doc_id long, text string, shared string, piece long"


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=80).map(str.encode), st.text("abc", max_size=9).map(lambda t: t.encode() * 9)))
def test_suffix_array(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    found = repeats(text, order, 9) if len(data) else []
    assert list(found) == [
        k > 0 and len(data) - max(i, order[k - 1]) >= 9 and data[i : i + 9] == data[order[k - 1] :][:9] for k, i in enumerate(order)
    ]


def brute(docs):
    first = {}
    for k, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            w = data[i : i + 50]
            first[w] = min(k, first.get(w, k))
    out = []
    for k, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < k:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((k, len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("share", [6_000_000, 2_000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(rb, "SHARE_BYTES", share)
    rng = random.Random(4)
    base = "".join(rng.choice("abcdé \n") for _ in range(3000))
    docs = [(k, "".join(base[(i := rng.randrange(2900)) : i + rng.randrange(20, 200)] for _ in range(rng.randrange(1, 9)))) for k in range(60)]
    docs += [(70, "a" * 49), (71, "a" * 50), (72, "a" * 300), (73, "ab" * 200), (74, "ba" * 40), (75, None), (76, ""), (77, base), (78, base), (78, base), (79, "x" + base[:60]), (80, "é" * 60_000)]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], DOCS).repartition(4)
    found = rb.remove_repeats(table).drop("removed").collect()
    assert sorted(map(tuple, found)) == brute(docs)


def test_no_documents(spark):
    assert rb.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_in_one_batch_send_on_one_set_of_pieces():
    text = "".join(random.Random(5).choice("abcdefgh ") for _ in range(400))
    _, _, _, h = rb.anchors(np.frombuffer(text.encode(), np.uint8), np.array([0, 400]))
    columns = [pa.array(range(90)), pa.array([text] * 90), pa.array([h.view(np.int64).tolist()] * 90, pa.list_(pa.int64()))]
    rows = pa.Table.from_batches(rb._pieces(iter([pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "shared"])]))).to_pylist()
    assert {r["doc_id"] for r in rows if r["piece"] is not None} == {0}
    assert [(r["doc_id"], r["start"], r["stop"]) for r in rows if r["piece"] is None] == [(k, 0, 400) for k in range(1, 90)]
