"""Token ids of text columns: the tokenizers library, asked once for each distinct piece."""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripframe.llm.text import ragged, subword_pieces


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow string columns to flat id arrays, equal to the library's ``encode``.

    Texts are cut as the tokenizer's own pattern cuts them and each distinct piece is
    encoded once; the ids of a bounded number of pieces are kept for later batches. Texts
    that hold the string of a special token, and tokenizers with another pattern, go to the
    library whole; with ``ordinary`` such a string is text like any other.
    """

    def __init__(self, path: str, ordinary: bool = False, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(self.tokenizer.to_str())
        self.tokenizer.encode_special_tokens = ordinary
        self.special = [] if ordinary else [t["content"] for t in described["added_tokens"]]
        normal = [n["type"] for n in (described["normalizer"] or {}).get("normalizers", [])]
        cutter = (described["pre_tokenizer"] or {}).get("type")
        self.spaced = described["normalizer"] is None and cutter == "ByteLevel"
        self.folded = normal == ["NFC", "Replace", "Lowercase"] and cutter == "Sequence"
        # For pieces of letters that are normal already and only have to be told apart.
        self.letters = Tokenizer.from_file(path)
        if self.spaced or self.folded:
            cut = pre_tokenizers.Split(" ", "merged_with_next") if self.spaced else pre_tokenizers.WhitespaceSplit()
            self.letters.normalizer = normalizers.Sequence([])
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([cut, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.letters.no_truncation()
            self.letters.no_padding()
        self.remembered = remembered
        self.known: dict[str, list[int]] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _joined(self, words: list[str], size: int = 200) -> list[bytes]:
        """Ids of pieces of letters, encoded ``size`` at a time: a call for each costs twice as much."""
        ids = []
        texts = [("" if self.spaced else " ").join(words[i : i + size]) for i in range(0, len(words), size)]
        for e in self.letters.encode_batch(texts, add_special_tokens=False):
            flat, word = np.array(e.ids, "<u4").tobytes(), np.array(e.word_ids)
            ends = [0, *(4 * np.flatnonzero(word[1:] != word[:-1]) + 4).tolist(), len(flat)]
            ids += [flat[a:b] for a, b in itertools.pairwise(ends)]
        return ids

    def _pieces(self, distinct: list[str]) -> list[bytes]:
        known = self.known
        unseen = [p for p in distinct if p not in known]
        if len(known) + len(unseen) > self.remembered:
            known = {p: known[p] for p in distinct if p in known}
        letters = [p for p in unseen if (p[1:].isalpha() and p[0] == " " if self.spaced else p.isalpha())]
        known.update(zip(letters, self._joined(letters), strict=True))
        others = [p for p in unseen if p not in known]
        known.update(zip(others, self._library(others), strict=True))
        self.known = known if len(known) <= self.remembered else {}
        return [known[p] for p in distinct]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end (uint32) and the offset of each row; null: no ids."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        whole = np.full(len(column), not (self.spaced or self.folded))
        for text in self.special:
            whole |= pc.match_substring(column, text).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(whole), "", column) if whole.any() else column
        if self.folded:
            # The library lowers letter by letter, so a capital sigma never becomes a final one.
            lowered = (t.lower() if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in plain.to_pylist())
            plain = pa.array(lowered, pa.large_string())
        codes, rows, distinct = subword_pieces(plain, self.spaced)
        ids, offsets = flatten(self._pieces(distinct.to_pylist()))
        index, ends = ragged(offsets, codes)
        ids, rows = ids[index], ends[rows]
        if not whole.any():
            return ids, rows
        more, more_rows = flatten(self._library(column.filter(pa.array(whole)).to_pylist()))
        # Rows of both kinds in their order: those done whole follow the others' ids.
        order = np.empty(len(whole), np.int64)
        order[whole] = len(whole) + np.arange(whole.sum())
        order[~whole] = np.flatnonzero(~whole)
        index, ends = ragged(np.concatenate([rows, more_rows[1:] + rows[-1]]), order)
        return np.concatenate([ids, more])[index], ends


def flatten(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids end to end, and the offset of each item's."""
    ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
    return np.frombuffer(b"".join(ids), "<u4"), np.append(0, ends // 4)


@functools.lru_cache(maxsize=4)
def encoder(path: str, ordinary: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, kept by a Python worker from task to task."""
    return TextEncoder(path, ordinary)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the id ``end`` after each row's ids."""
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))
