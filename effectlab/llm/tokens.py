"""Exact, fast tokenisation of whole texts inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A space between two white-space characters (or before the text's end) belongs
# to a longer white-space token, so the text cannot be cut there.
_INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


# Latin letters, then common punctuation, and perhaps the same on the next line:
# the pre-tokenizer splits such a chunk exactly between these groups.
_LETTERS, _MARKS = "([A-Za-zÀ-ÖØ-öø-ɏ]+)", "([.,;:!?*#$%&|]*)"
_WORD = re.compile(f"{_LETTERS}{_MARKS}(?:\n{_LETTERS}{_MARKS})?")


def _byte_letters() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 ones stand for themselves, the rest follow from code point 256."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in kept)
    return {b: chr(256 + n) for n, b in enumerate(rest)}


class _Chunks(dict):
    """The ids of chunks, worked out when a chunk is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self._find = find

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self._find(chunk)
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Byte-level BPE never merges across a space that follows a word, so a text's
    ids are the ids of its space-led chunks, one after the other. Each distinct
    chunk is encoded once and remembered, which is several times faster than
    encoding running text and gives the same ids. Texts with runs of white space
    that contain spaces, texts with a string that the tokenizer knows as a token of its
    own (such as an end mark), and tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._remember = remember
        self._pieces = _Chunks(self._piece)
        self._first = _Chunks(lambda chunk: self._chunk("", chunk))
        self._spaced = _Chunks(lambda chunk: self._chunk(" ", chunk))
        self._letters = _byte_letters()
        self._model = self._tokenizer.model
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self._own = [t["content"] for t in spec.get("added_tokens") or []]
        self._by_chunk = (
            split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not spec.get("normalizer")
        )

    def _whole(self, texts: list[str], own: bool = True) -> list[bytes]:
        """The library's ids of texts. Without ``own``, it needn't look for strings that
        are tokens of their own, which is faster."""
        self._tokenizer.encode_special_tokens = not own
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([self._packed[i] for i in e.ids]) for e in found]

    def _piece(self, text: str) -> bytes:
        """The ids of one token of the pre-tokenizer."""
        if text[0] == " " and text.isascii() and text[1:].isalpha():
            text = self._letters[32] + text[1:]
        elif not (text.isascii() and text.isalpha()):
            text = text.encode().decode("latin-1").translate(self._letters)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(text)])

    def _chunk(self, lead: str, chunk: str) -> bytes:
        """The ids of a chunk without spaces that follows ``lead``."""
        if not (m := _WORD.fullmatch(chunk)):
            return self._whole([lead + chunk], own=False)[0]
        word, marks, below, more = m.groups()
        pieces = self._pieces
        ids = pieces[lead + word]
        if marks:
            ids += pieces[marks]
        if below:
            ids += pieces["\n"] + pieces[below]
            if more:
                ids += pieces[more]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        if not self._by_chunk:
            return self._whole(texts)
        out = []
        for text in texts:
            if _INNER_SPACE.search(text) or any(x in text for x in self._own):
                out += self._whole([text])
                continue
            if len(self._spaced) > self._remember:
                for known in (self._spaced, self._first, self._pieces):
                    known.clear()
            first, *rest = text.split(" ")
            out.append(self._first[first] + b"".join(map(self._spaced.__getitem__, rest)))
        return out


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def slices(texts: list[str | None], chars: int = 4_000_000):
    """Consecutive (start, texts) slices of about ``chars`` characters, with
    nulls as empty texts, so that working memory doesn't follow the batch."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars or i == len(texts) - 1:
            yield start, [x or "" for x in texts[start : i + 1]]
            start, size = i + 1, 0
