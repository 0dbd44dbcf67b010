"""Byte-level BPE vocabularies (tokenizer ``.json`` files), word by word.

A byte-level BPE tokenizer cuts a text into words first and never merges
across them, so whatever is computed per word can be remembered. Running
text repeats its words, and a cache turns most of the work into lookups.
"""

from __future__ import annotations

import json
import re
import string
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The word pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space as the word pattern understands it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: ASCII punctuation but the apostrophe, which can go with the letters behind it.
_MARKS = r"!-&(-/:-@\[-`{-~"
#: Stretches that the word pattern never reads across: white space with the non-space run behind it,
#: which ends early where punctuation follows plain letters, so that "end" and "end." share an entry.
STRETCHES = re.compile(f"[{_SPACE}]*+(?:[A-Za-z]++(?=[{_MARKS}])|[^{_SPACE}]+)|[{_SPACE}]+")
#: Bytes that each of the two caches may take before it starts afresh.
CACHE_BYTES = 100 << 20
#: Characters of the longest text that is remembered; longer ones, as in scripts without blanks, hardly repeat.
LONGEST_KEPT = 64
#: A dictionary entry's own share of the memory, while the dictionary grows.
_ENTRY_BYTES = 100
#: Bytes of text whose pieces are told apart at a time.
BLOCK_BYTES = 16 << 20
#: Bytes that are plain white space, plain letters, and the marks of ``_MARKS``.
_IS_SPACE, _IS_LETTER, _IS_MARK = (np.isin(np.arange(256), [*kind]) for kind in (
    b"\t\n\v\f\r ", string.ascii_letters.encode(), string.punctuation.replace("'", "").encode()))


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte value in such vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_ALPHABET = byte_alphabet()


def read_spec(path: str) -> str:
    """The file's text, refused unless it is a plain byte-level BPE tokenizer."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer")
             and not model.get("dropout") and not model.get("ignore_merges")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def text_blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``BLOCK_BYTES`` of text in ``column``, each of one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = done = 0
    while at < len(ends):
        until = max(int(np.searchsorted(ends, done + BLOCK_BYTES, "right")), at + 1)
        yield batch.slice(at, until - at)
        at, done = until, int(ends[until - 1])


def distinct_pieces(texts: pa.Array, whole: pa.Array | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts into pieces that the word pattern never reads across, and list each distinct piece once.

    Gives the distinct pieces, for every piece in order its place in that
    list, and where each text's pieces start, with the end of the last one.
    Cuts lie before white space that follows something else, and between
    plain letters and punctuation. Characters that may themselves be white
    space beyond ASCII get no cut behind them, which only makes a piece
    longer. Texts marked in ``whole`` are one piece. A null text has no
    pieces, like an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    starts, space = np.zeros(len(data), bool), _IS_SPACE[data]
    starts[1:] = space[1:] & ~space[:-1]
    beyond = np.flatnonzero(starts[1:] & (data[:-1] >= 0x80)) + 1
    # White space beyond ASCII is encoded as C2 xx or as E1, E2 or E3 xx xx.
    lead = data.take(beyond - 3, mode="wrap")
    starts[beyond] = (data[beyond - 2] != 0xC2) & ((lead < 0xE1) | (lead > 0xE3))
    starts[1:] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    for i in [] if whole is None else np.flatnonzero(whole):
        starts[offsets[i]:offsets[i + 1]] = False
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), np.searchsorted(starts, offsets)


class WordCache:
    """Values of texts put together from the values of their words.

    ``of_word`` gives the value of one word, written in the byte alphabet;
    ``of_added`` that of an added token such as an end-of-text mark, which
    is matched inside texts before anything else; ``joined`` combines values.
    """

    def __init__(self, added: list[str], of_word: Callable, of_added: Callable, joined: Callable):
        self.of_word, self.of_added, self.joined = of_word, of_added, joined
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") \
            if added else None
        self.stretches = _Remembered(self._stretch)
        self.words = _Remembered(self._word)

    def _word(self, word: str):
        if word.isascii() and word.isprintable():
            return self.of_word(word.replace(" ", _ALPHABET[0x20]))
        return self.of_word(word.encode().decode("latin-1").translate(_ALPHABET))

    def _stretch(self, text: str):
        # Letters with at most one blank before them are one word; no need to match the pattern.
        if text.removeprefix(" ").isalpha():
            return self._word(text)
        return self.joined(map(self.words.__getitem__, WORDS.findall(text)))

    def of_text(self, text: str):
        if self.added is None or not self.added.search(text):
            return self._plain(text)
        return self.joined([self.of_added(piece) if k % 2 else self._plain(piece)
                            for k, piece in enumerate(self.added.split(text))])

    def of_pieces(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """The values of the distinct pieces of many texts, with the places and starts of ``distinct_pieces``."""
        if self.added is None:
            pieces, places, starts = distinct_pieces(texts)
            return [self.stretches[piece] for piece in pieces], places, starts
        marked = pc.fill_null(pc.match_substring_regex(texts, self.added.pattern), False)
        pieces, places, starts = distinct_pieces(texts, marked)
        return [self.of_text(piece) if self.added.search(piece) else self.stretches[piece] for piece in pieces], places, starts

    def _plain(self, text: str):
        return self.joined(map(self.stretches.__getitem__, STRETCHES.findall(text)))


class _Remembered(dict):
    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute
        self.taken = 0

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            if self.taken > CACHE_BYTES:
                self.clear()
                self.taken = 0
            self.taken += _ENTRY_BYTES + sys.getsizeof(key) + sys.getsizeof(value)
            self[key] = value
        return value
