"""Log-likelihood of texts under a subword model that weighs every segmentation.

The pieces of an existing vocabulary span a lattice over each word: every way to cut the word
into pieces is a path. A forward recursion over the lattice adds the probabilities of all paths
up in log space, so that a text's score is its whole probability, not that of one
segmentation. The vocabulary's order gives the pieces their first weights; the texts that
the model is learned from refine them. Beside it stands a plain model of word counts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.frequent import most_frequent
from tripframe.llm.lexicon import compile_words
from tripframe.llm.stored import stored
from tripframe.llm.text import flat, slices, words
from tripframe.llm.tokens import tokenizer_file
from tripframe.sources.tables import read_table

FREQUENT_WORDS = 100_000  # whose counts every task has; other words are joined with theirs
KEY_BYTES = 64  # longer words go by their digest
PRIOR_PIECES = 10_000  # pieces that the vocabulary's own weights count as, beside the learned ones
WORDS_AT_ONCE = 40_000
ADDED = 0.1  # to each word's count


class Vocabulary(NamedTuple):
    """Pieces as bytes in ascending order, a space standing for a word's beginning.

    ``targets[state, byte]`` is the next state of the automaton that knows them (-1: none),
    ``passed`` the number of pieces to add on that way for a piece's place in the order, and
    ``ends`` tells which states end a piece. ``weights`` sum to 1; the last is that of a text's end.
    """

    pieces: list[bytes]
    targets: np.ndarray
    passed: np.ndarray
    ends: np.ndarray
    weights: np.ndarray


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """Read a sentencepiece vocabulary, kept by a Python worker from task to task.

    Its scores order the pieces by how early they were found worth having; as in natural
    text, the piece at place r weighs 1 / r. Single bytes are pieces too, so that every text
    has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in ids}
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    weights = {piece: 1 / (place + 10) for place, piece in enumerate(ranked)}
    for byte in range(256):
        weights.setdefault(bytes([byte]), 1 / (len(ranked) + 10))
    return compiled({p: w for p, w in weights.items() if b" " not in p[1:]})


def compiled(weights: dict[bytes, float]) -> Vocabulary:
    """The vocabulary of the given pieces; a text's end weighs as much as the heaviest piece."""
    pieces = sorted(weights)
    edges, to, by, ends = compile_words(pieces)
    targets, passed = np.full((len(ends), 256), -1, np.int32), np.zeros((len(ends), 256), np.int32)
    targets[edges >> 8, edges & 255], passed[edges >> 8, edges & 255] = to, by
    found = np.array([weights[p] for p in pieces] + [max(weights.values())])
    return Vocabulary(pieces, targets, passed, ends == 1, found / found.sum())


class Lattice:
    """All pieces that fit anywhere in the given words, each word with a space before it."""

    def __init__(self, distinct: pa.Array, known: Vocabulary):
        data, offsets = flat(pc.binary_join_element_wise(" ", distinct.cast(pa.string()), ""))
        self.words = len(distinct)
        word = np.repeat(np.arange(self.words), np.diff(offsets))
        starts, sizes, pieces = [], [], []
        at, state, place, depth = np.arange(len(data)), np.zeros(len(data), np.int64), np.zeros(len(data), np.int64), 0
        while len(at):
            byte = data[at + depth]
            place = place + known.passed[state, byte]
            state = known.targets[state, byte]
            depth += 1
            hit = (state >= 0) & known.ends[state]
            starts.append(at[hit])
            sizes.append(np.full(hit.sum(), depth))
            pieces.append(place[hit])
            on = (state >= 0) & (at + depth < offsets[word[at] + 1])
            at, state, place = at[on], state[on], place[on]
        start, size = np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*sizes, np.zeros(0, np.int64)])
        # A node stands before each byte of a word and one after its last.
        self.first = offsets[:-1] + np.arange(self.words)
        self.last = offsets[1:] + np.arange(self.words)
        owner = word[start]
        self.start, self.end, self.piece = start + owner, start + owner + size, np.concatenate([*pieces, np.zeros(0, np.int64)])
        self.begin_depth, self.end_depth = self.start - self.first[owner], self.end - self.first[owner]

    def sums(self, weight: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each node, the log of the summed weights of all ways from its word's beginning, or to its end."""
        near, far = (self.end, self.start) if backward else (self.start, self.end)
        depth = self.begin_depth.max(initial=0) - self.begin_depth if backward else self.end_depth
        order = np.lexsort((far, depth))
        near, far, weight, depth = near[order], far[order], weight[self.piece[order]], depth[order]
        groups = np.flatnonzero(np.append(True, far[1:] != far[:-1])[: len(far)])
        levels = np.flatnonzero(np.append(True, depth[groups][1:] != depth[groups][:-1])[: len(groups)])
        total = np.zeros(self.last[-1] + 1 if self.words else 0)
        for a, b in zip(levels.tolist(), [*levels[1:].tolist(), len(groups)], strict=True):
            own = groups[a:b]
            rows = slice(own[0], groups[b] if b < len(groups) else len(far))
            total[far[own]] = np.logaddexp.reduceat(total[near[rows]] + weight[rows], own - own[0])
        return total

    def likelihood(self, weight: np.ndarray) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations."""
        return self.sums(weight)[self.last]

    def expected(self, weight: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each occurring ``times``."""
        ahead, behind = self.sums(weight), self.sums(weight, backward=True)
        owner = np.searchsorted(self.last, self.end)
        share = np.exp(ahead[self.start] + weight[self.piece] + behind[self.end] - ahead[self.last][owner])
        return np.bincount(self.piece, weights=share * times[owner], minlength=len(weight))


def word_key(word: str) -> Column:
    """The word itself, or a space and its digest if it is long."""
    return F.when(F.octet_length(word) > KEY_BYTES, F.concat(F.lit(" "), F.sha2(word, 256))).otherwise(F.col(word))


def word_keys(distinct: pa.Array) -> pa.Array:
    """``word_key`` of each word."""
    long = pc.greater(pc.binary_length(distinct), KEY_BYTES)
    if not pc.any(long).as_py():
        return distinct
    digests = [" " + hashlib.sha256(w.encode()).hexdigest() for w in distinct.filter(long).to_pylist()]
    return pc.replace_with_mask(distinct, long, pa.array(digests, distinct.type))


def count_words(docs: DataFrame) -> DataFrame:
    """Count the words of all texts, A-Z in lower case: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, distinct = words(pc.ascii_lower(batch["text"]))
            n = np.bincount(codes, minlength=len(distinct))
            seen = np.flatnonzero(n)  # white space is in the dictionary too
            yield pa.RecordBatch.from_arrays([distinct.take(seen).cast(pa.string()), pa.array(n[seen])], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def learn_weights(counts: DataFrame, texts: int, path: str) -> np.ndarray:
    """Log probability of each piece of the vocabulary, and last of a text's end.

    One step of expectation maximisation over all counted words: each word's segmentations
    share its count by the vocabulary's own weights, which also count as PRIOR_PIECES
    pieces. The driver receives one number for each piece.
    """

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        weight, total = np.log(known.weights), np.zeros(len(known.weights))
        for batch in slices(batches, "word", 16 * WORDS_AT_ONCE):
            total += Lattice(batch["word"], known).expected(weight, batch["n"].to_numpy())
        piece = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], ["piece", "n"])

    weights = PRIOR_PIECES * vocabulary(path).weights
    for piece, n in counts.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
        weights[piece] += n
    weights[-1] += texts
    return np.log(weights / weights.sum())


def score_texts(docs: DataFrame, learned_from: DataFrame, path: str) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text) by models learned from those of ``learned_from``.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text is its
    words and one end. Null texts are empty, other columns are ignored and repeated rows are
    scored each. Returns per row of ``docs``: doc_id, n_tokens (words and end), n_known (those
    also learned from), train_tokens, base_score (log10 probability by word counts, each count
    raised by ADDED) and score (log10 probability by the piece lattice).

    Word counts grow with the input and stay a table. The FREQUENT_WORDS most frequent ones go
    to every task; what is left of each text is joined with the table, so no word is hot there.
    """
    counts = stored(count_words(learned_from), "word-counts")
    texts = learned_from.count()
    sizes = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct_tokens = (sizes["n"] or 0) + texts, sizes["distinct"] + (texts > 0)
    whole = tokens + ADDED * (distinct_tokens + 1)
    top = most_frequent(counts, FREQUENT_WORDS).select(word_key("word").alias("word"), "n").toArrow().combine_chunks()
    frequent = pa.chunked_array(top["word"], pa.string()).combine_chunks()
    rated = np.log10((np.append(top["n"].to_numpy(), 0) + ADDED) / whole)
    weight = learn_weights(counts, texts, path)
    end = np.log10((texts + ADDED) / whole)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, done = vocabulary(path), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            codes, rows, distinct = words(pc.ascii_lower(batch["text"]))
            used, codes = np.unique(codes, return_inverse=True)
            distinct = distinct.take(used).cast(pa.string())
            chunks = [Lattice(distinct.slice(i, WORDS_AT_ONCE), known).likelihood(weight) for i in range(0, len(distinct), WORDS_AT_ONCE)]
            text, n = np.repeat(np.arange(batch.num_rows), np.diff(rows)), batch.num_rows
            likely = np.bincount(text, weights=np.concatenate([*chunks, np.zeros(0)])[codes], minlength=n) + weight[-1]
            keys = word_keys(distinct)
            place = pc.fill_null(pc.index_in(keys, frequent), -1).to_numpy()[codes]
            common = place >= 0
            base = np.bincount(text[common], weights=rated[place[common]], minlength=n)
            # Each text's other words, once with their number.
            other, times = np.unique(text[~common] * len(used) + codes[~common], return_counts=True)
            lists = pa.StructArray.from_arrays([keys.take(other % max(len(used), 1)), pa.array(times)], ["word", "n"])
            ends = np.searchsorted(other, np.arange(n + 1) * len(used)) if len(used) else np.zeros(n + 1)
            columns = [
                pa.array((task << 40) + done + np.arange(n)),
                batch["doc_id"],
                pa.array(np.diff(rows) + 1),
                pa.array(np.bincount(text[common], minlength=n) + int(texts > 0)),
                pa.array(base + end),
                pa.array(likely / np.log(10)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists),
            ]
            done += n
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "others"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"row long, doc_id {id_type}, n_tokens long, n_known long, base double, score double, others array<struct<word: string, n: long>>"
    scored = stored(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, fields), "scored")
    others = scored.select("row", F.explode("others").alias("other")).select("row", "other.*")
    matched = others.join(counts.select(word_key("word").alias("word"), F.col("n").alias("c")), "word", "left")
    chance = F.log10((F.coalesce("c", F.lit(0)) + ADDED) / F.lit(float(whole)))
    rest = matched.groupBy("row").agg(F.sum(F.col("n") * chance).alias("rest"), F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("rest_known"))
    zero = F.lit(0)
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", zero)).alias("base_score"),
        "score",
    )


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents by models learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_texts(docs, docs.filter(~held_out), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
