import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from effectlab.llm import packing, rans, token_store
from effectlab.llm.tokens import encoder, tokenizer_file

# Texts made up for the tests: white space in odd places, marks, other scripts.
ODD = [
    "", " ", "  ", "   ", "a  b", "a   b", "a \n b", "a\n \nb", " a", "it's  we're 's", "x \n", "é\xa0 b",
    "a\t b  \n", "<|endoftext|> hi", "hi <|endoftext|> yo", "a<|endoftext|>b c <|endoftext", "<|endoftext|>", "a b ", "Zwei Wörter, und\nmehr.", "数据 分析", "x,\ny", "ab12 3,4", "word.\nNext,",
]
DOCS = "doc_id long, text string, source string, sequence_id long, part int"


def plain(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def rows(texts):
    return [(i, t, None, 7, 1) for i, t in enumerate(texts)]


def test_chunked_ids_equal_those_of_whole_texts():
    found = encoder(tokenizer_file()).encode(ODD)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == plain(ODD)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab é.,'\n\t 1s", max_size=30))
def test_chunked_ids_of_any_spacing(text):
    assert np.frombuffer(encoder(tokenizer_file()).encode([text])[0], "<u4").tolist() == plain([text])[0]


@pytest.mark.parametrize("n", [1, 5, 1023, 1024, 1025, 600_000])
def test_range_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype("<u4")
    table = rans.Table.of(ids)
    assert table.freqs.sum() == 1 << rans.SCALE
    segments = rans.encode(ids, table)
    decode = rans.Decoder(rans.Table(table.symbols, table.freqs)).decode
    assert np.array_equal(np.concatenate([decode(s) for s in segments]), ids)
    assert np.array_equal(decode(segments[-1]), ids[-segments[-1]["n"] :])


def test_range_coder_finds_changed_bytes():
    ids = np.arange(5000, dtype="<u4") % 700
    table = rans.Table.of(ids)
    segment = rans.encode(ids, table)[0]
    segment["words"] = bytes([segment["words"][0] ^ 1]) + segment["words"][1:]
    with pytest.raises(ValueError):
        rans.Decoder(table).decode(segment)


def test_store_round_trip(spark, tmp_path):
    texts = [*ODD, None, "long " * 30_000, "same", "same"]
    docs = spark.createDataFrame(rows(texts), DOCS).repartition(5)
    token_store.write_store(docs, str(tmp_path / "store"))
    found = token_store.read_digest(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(found, plain([t or "" for t in texts]), strict=True):
        ids.append(2)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_store_of_several_shards_and_of_no_rows(spark, tmp_path):
    texts = [f"document {i} " * (i % 7) for i in range(300)]
    token_store.write_store(spark.createDataFrame(rows(texts), DOCS).repartition(5), str(tmp_path / "many"), shard_tokens=50)
    assert spark.read.parquet(str(tmp_path / "many")).count() > 20
    found = token_store.read_digest(spark, str(tmp_path / "many")).orderBy("doc_id").collect()
    lengths = [len(x) + 1 for x in plain(texts)]
    assert [(r.start, r.n_tokens) for r in found] == [(sum(lengths[:i]), n) for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows([]), DOCS)
    token_store.write_store(docs, str(tmp_path / "none"))
    assert token_store.read_digest(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 3000), st.sampled_from([128, 512, 1024])), max_size=40))
def test_windows_hold_each_token_once_and_are_full(lengths):
    seen = [np.zeros(n, int) for n in lengths]
    for size, pieces in packing.plan_windows(lengths):
        assert sum(p[2] for p in pieces) == size and size & (size - 1) == 0
        for doc, start, n in pieces:
            assert n > 0
            seen[doc][start : start + n] += 1
    assert all((s == 1).all() for s in seen)


def test_step_groups_hold_equal_work():
    rng = np.random.default_rng(1)
    windows = packing.plan_windows(rng.integers(1, 2500, 4000).tolist())
    groups = packing.step_groups(windows)
    large = [g for g, (size, _) in zip(groups, windows) if size == 1024]
    counts = np.bincount(large)
    assert counts.max() - counts.min() <= 1 and counts.max() <= packing.STEP_TOKENS // 1024


def test_pieces_of_odd_documents(spark):
    texts = [*ODD, None, "long " * 30_000, "same", "same"]
    found = packing.pack(spark.createDataFrame(rows(texts), DOCS)).collect()
    ids = [np.array([*x, 0], "<u4") for x in plain([t or "" for t in texts])]
    assert sum(r.length for r in found) == sum(map(len, ids))
    windows = {}
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
    for pieces in windows.values():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at == pieces[0][2]
    assert packing.pack(spark.createDataFrame([], DOCS)).count() == 0
