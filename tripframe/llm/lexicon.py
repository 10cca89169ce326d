"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

The frequent words are compiled into a minimal acyclic transducer: an automaton whose words
share beginnings and endings, with numbers on its edges that add up to a word's place in the
table of token ids. It is one flat file that the Python workers of a machine map into memory
together. Words outside the lexicon are merged pair by pair, exactly as the vocabulary's
merge list says, all new words of a batch at once.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.frequent import most_frequent
from tripframe.llm.stored import stored
from tripframe.llm.text import flat, ragged, slices, spans, subword_pieces
from tripframe.llm.tokens import tokenizer_file
from tripframe.sources.tables import read_table

LEXICON_WORDS = 30_000  # the most frequent ones; others are merged, with the same result

IDS_AT_ONCE = 1 << 20  # decoded together
DIGEST_COLUMNS = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
DIGEST_FIELDS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BytePairs:
    """The merge list of a byte-level tokenizer file, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary = described["model"]["vocab"]
        letters = byte_letters()
        self.first = np.array([vocabulary[c] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], NO_PAIR), np.append(order, NO_PAIR)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte = {c: b for b, c in enumerate(letters)}
        tokens = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items() if i not in self.special.values()}
        tokens |= {i: text.encode() for text, i in self.special.items()}
        table = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self.token_offsets = np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1]
        self.token_bytes = np.frombuffer(table.buffers()[2], np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of words given as bytes end to end.

        In turn, every word merges all places of its earliest pair in the merge list, from
        the left where they overlap, until no pair of it is in the list.
        """
        ids, word = self.first[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        done_ids, done_words = [], []
        while len(ids):
            keys = np.append(ids[:-1] << 32 | ids[1:], -1)
            at = np.searchsorted(self.keys, keys)
            rank = np.where((self.keys[at] == keys) & np.append(word[1:] == word[:-1], False), self.ranks[at], NO_PAIR)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_PAIR
            done_ids.append(ids[over])
            done_words.append(word[over])
            chosen = (rank == best) & ~over
            # Of places that overlap, as in a run of one letter, every other one merges.
            index = np.arange(len(ids))
            run = index - np.maximum.accumulate(np.where(chosen, -1, index))
            chosen &= run % 2 == 1
            ids = ids.copy()
            ids[chosen] = self.merged[rank[chosen]]
            keep = ~over & ~np.append(False, chosen[:-1])
            ids, word = ids[keep], word[keep]
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_ids)[order], np.searchsorted(word[order], np.arange(len(offsets)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts whose token ids lie end to end, and their offsets."""
        index, ends = ragged(self.token_offsets, ids)
        return self.token_bytes[index], ends[offsets]


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The merge list of a file, kept by a Python worker from task to task."""
    return BytePairs(path)


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimal acyclic automaton of distinct words in ascending order.

    Returns the edges, sorted, as state << 8 | byte, the state and the number of words passed
    by on each, and whether each state ends a word. A word's place in the order is the sum of
    the numbers on its way.
    """
    known: dict[tuple, int] = {}
    ends, below, edges = [], [], []

    def settle(final: bool, out: list[tuple[int, int]]) -> int:
        """The state with this ending and these edges, made if there is none yet."""
        key = (final, *out)
        if key not in known:
            known[key] = len(ends)
            ends.append(final)
            below.append(int(final) + sum(below[s] for _, s in out))
            edges.append(out)
        return known[key]

    # The states along the latest word; what branches off earlier words is settled.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, out)))

    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        path += [(i == len(word) - 1, []) for i in range(common, len(word))]
        last = word
    close(0)
    root = settle(*path[0])
    rows = []
    for state, out in enumerate(edges):
        passed = int(ends[state])
        for byte, target in out:
            rows.append(((len(edges) - 1 - state) << 8 | byte, len(edges) - 1 - target, passed))
            passed += below[target]
    assert root == len(edges) - 1  # so that numbering from the end makes it state 0
    rows = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 1], rows[:, 2], np.array(ends[::-1], np.int64)


class Lexicon:
    """A compiled lexicon, read from its file through memory mapping."""

    def __init__(self, path: str):
        table = np.load(path, mmap_mode="r")
        sizes = table[:6].tolist()
        self.edges, self.targets, self.passed, self.ends, self.offsets, self.ids = np.split(table[6:], np.cumsum(sizes)[:-1])

    @staticmethod
    def write(path: str, words: list[str], pairs: BytePairs) -> None:
        ordered = sorted(w.encode() for w in set(words) if w)
        ids, offsets = pairs.encode(*flat(pa.array([w.decode() for w in ordered], pa.string())))
        parts = [*compile_words(ordered), offsets, ids]
        np.save(path, np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Place of each word, given as bytes end to end, or -1."""
        found = np.full(len(offsets) - 1, -1)
        if not len(self.edges):
            return found
        lengths, word = np.diff(offsets), np.arange(len(found))
        state, place = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        depth = 0
        while len(word):
            over = lengths[word] == depth
            hit = over & (self.ends[state] == 1)
            found[word[hit]] = place[hit]
            word, state, place = word[~over], state[~over], place[~over]
            keys = state << 8 | data[offsets[word] + depth]
            at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            on = self.edges[at] == keys
            word, state, place = word[on], self.targets[at[on]], place[on] + self.passed[at[on]]
            depth += 1
        return found


@functools.lru_cache(maxsize=2)
def lexicon(name: str) -> Lexicon:
    """The lexicon that the session distributes under ``name``."""
    return Lexicon(SparkFiles.get(name))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pieces of all texts, up to ``limit``, counted over the whole of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, distinct = subword_pieces(batch["text"], spaced=True)
            times = np.bincount(codes, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(times)], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in most_frequent(stored(counts, "word-counts"), limit).select("word").collect()]


def distribute_lexicon(docs: DataFrame, tokenizer: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs``, hand the file to all executors, return its name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="tripframe-lexicon-"), name)
    Lexicon.write(path, frequent_words(docs, limit), byte_pairs(tokenizer))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_texts(column: pa.Array, pairs: BytePairs, words: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows end to end and the offset of each row; null: no ids.

    The string of a special token becomes its id, and the texts around it stand alone.
    """
    column = pc.fill_null(column, "")
    for text, number in pairs.special.items():
        holds = pc.match_substring(column, text)
        if pc.any(holds).as_py():
            parts = [t.split(text) for t in column.to_pylist()]
            ids, offsets = encode_texts(pa.array([p for x in parts for p in x], column.type), pairs, words)
            sizes = np.array([len(x) for x in parts])
            last = np.cumsum(sizes)
            between = np.setdiff1d(np.arange(1, last[-1] + 1), last)
            ids = np.insert(ids, offsets[between], number)
            offsets = offsets + np.searchsorted(between, np.arange(len(offsets)), side="right")
            return ids, offsets[np.append(0, last)]
    codes, rows, distinct = subword_pieces(column, spaced=True)
    data, offsets = flat(distinct)
    place = words.find(data, offsets)
    unseen = np.flatnonzero(place < 0)
    index, ends = ragged(offsets, unseen)
    merged, merged_offsets = pairs.encode(data[index], ends)
    starts, lengths = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
    seen = np.flatnonzero(place >= 0)
    starts[seen], lengths[seen] = words.offsets[place[seen]], np.diff(words.offsets)[place[seen]]
    starts[unseen], lengths[unseen] = merged_offsets[:-1] + len(words.ids), np.diff(merged_offsets)
    index, ends = spans(starts[codes], lengths[codes])
    return np.concatenate([words.ids, merged])[index], ends[rows]


def with_token_ids(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add token_ids (array of int) to ``docs`` (text, ...); null texts have none.

    An earlier column of the name is replaced.
    """
    columns = [c for c in docs.columns if c != "token_ids"]
    name = distribute_lexicon(docs, tokenizer, lexicon_words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = encode_texts(batch["text"], byte_pairs(tokenizer), lexicon(name))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), lists], [*columns, "token_ids"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).mapInArrow(encode, f"{fields}, token_ids array<int>")


def digests(ids: np.ndarray, offsets: np.ndarray, pairs: BytePairs) -> list[pa.Array]:
    """For each run of ids: their number, the digest of the listed ids, and that of the text they decode to."""
    data, ends = pairs.decode(ids, offsets)
    data, ends, bounds = data.tobytes(), ends.tolist(), offsets.tolist()
    texts = (data[a:b].decode(errors="replace").encode() for a, b in itertools.pairwise(ends))
    listed = (",".join(map(str, ids[a:b].tolist())).encode() for a, b in itertools.pairwise(bounds))
    return [pa.array(np.diff(offsets)), *(pa.array([hashlib.sha256(x).hexdigest() for x in xs], pa.string()) for xs in (listed, texts))]


def decode_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode the token_ids of documents and digest both the ids and the text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the text in UTF-8), so that two encoders can be compared.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch["token_ids"]), 0).to_numpy())
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // IDS_AT_ONCE)) + 1):
                own = batch.slice(rows[0] if len(rows) else 0, len(rows))
                offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(own["token_ids"]), 0).to_numpy()))
                found = digests(own["token_ids"].flatten().to_numpy(), offsets, byte_pairs(tokenizer))
                yield pa.RecordBatch.from_arrays([own["doc_id"], *found], DIGEST_COLUMNS)

    return encoded.select("doc_id", "token_ids").mapInArrow(digest, DIGEST_FIELDS)


def encode_digests(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``decode_digests`` of the encoded texts of ``docs`` (doc_id, text), without keeping their ids.

    Texts are encoded, decoded and digested a slice at a time, in the same Python worker.
    """
    name = distribute_lexicon(docs, tokenizer, lexicon_words)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = digests(*encode_texts(batch["text"], byte_pairs(tokenizer), lexicon(name)), byte_pairs(tokenizer))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], DIGEST_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, DIGEST_FIELDS)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table and digest the results."""
    docs = read_table(spark, data_dir, "documents")
    return encode_digests(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
