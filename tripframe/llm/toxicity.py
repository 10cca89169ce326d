"""Toxicity scores from texts restored by a noisy-channel decoder.

A writer's word reaches us through a channel that swaps letters for look-alikes, repeats them
or sets signs and spaces between them. Each word that shows such traces becomes a lattice of
the letters it may stand for, and the Viterbi path under a letter-pair language model is
taken as the word. Restored words and their beginnings are then held against those that
labelled documents show to be toxic. Signs at a word's edges may as well not belong to it
(``@bob``, ``3idiots``), so a word is also read by its letters alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import Pieces, slices, words
from tripframe.sources.tables import read_table

FIT_DOCUMENTS = 10_000  # labelled documents that the model is learned from, at most
BEGINNINGS = (4, 5, 6)  # letters of the word beginnings that count as features
SPACED_LETTERS = 4  # single letters in a row that may be a word spelled with spaces

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "€": "e", "+": "t"}
SIGN_COST = 0.7  # of reading a sign as a letter
UNSEEN = -12.0  # log-probability of a letter pair that no text has
SILENT_COST = 0.2  # of leaving out a letter repeated more than once or a sign between letters
DOUBLED_COST = 5.0  # of leaving out one of just two equal letters, which mostly are both meant

LETTERS_ONLY = re.compile(r"[\W\d_]*?([^\W\d_]+)[\W\d_]*")
REPEATED = re.compile(r"(.)\1")
TRIPLED = re.compile(r"(.)\1\1")
RUNS = re.compile(r"(.)\1*", re.DOTALL)
PUNCTUATION = re.compile(r"^(?:[^\w@$€+!|]|_)+|(?:[^\w@$€+!|]|_)+$")  # at the edges, without look-alikes


class Model(NamedTuple):
    """What ``learn`` finds.

    ``pairs``: log-probability of a letter after another; ``toxic``: share of toxic documents
    by feature; ``weights``: of a constant and the two measures that ``evidence`` gives.
    """

    pairs: dict[str, float]
    toxic: dict[str, float]
    weights: tuple[float, float, float]


def restore(word: str, pairs: dict[str, float]) -> str:
    """The likeliest letters behind a lower-case word; ordinary words stay as they are."""
    word = PUNCTUATION.sub("", word)
    # Usual pairs of equal letters stay, as they would in the lattice.
    if word.isalpha() and not TRIPLED.search(word) and all(pairs.get(c + c, UNSEEN) >= -DOUBLED_COST for c in REPEATED.findall(word)):
        return word
    if not any(c.isalpha() for c in word):
        return ""
    runs = [len(run[0]) for run in RUNS.finditer(word) for _ in run[0]]
    exclaimed = len(word.rstrip("!"))
    paths = {"^": (0.0, "")}
    for i, sign in enumerate(word):
        options = [(c, SIGN_COST) for c in LOOKALIKES.get(sign, "")]
        if sign.isalpha():
            options.append((sign, 0.0))
        repeated = i > 0 and word[i - 1] == sign
        silent = repeated or i >= exclaimed or (not sign.isalnum() and 0 < i < len(word) - 1)
        silence = DOUBLED_COST if options and runs[i] == 2 and i < exclaimed else SILENT_COST
        reached: dict[str, tuple[float, str]] = {}
        for last, (score, text) in paths.items():
            steps = [(c, score - cost + pairs.get(last + c, UNSEEN), text + c) for c, cost in options]
            if silent or not options:
                steps.append((last, score - silence, text))
            for c, total, longer in steps:
                if c not in reached or total > reached[c][0]:
                    reached[c] = (total, longer)
        paths = reached
    return max((score + pairs.get(last + "$", UNSEEN), text) for last, (score, text) in paths.items())[1]


def readings(word: str, pairs: dict[str, float]) -> tuple[str, ...]:
    """The restored word and, if they differ, its letters without the signs around them."""
    restored = restore(word, pairs)
    if restored == word:
        return (word,)
    plain = LETTERS_ONLY.fullmatch(word)
    return (restored, plain[1]) if plain and plain[1] != restored else (restored,)


def features(read: tuple[str, ...]) -> set[str]:
    """Each reading of a word, marked as whole, and its beginnings."""
    return {word[:n] for word in read for n in BEGINNINGS if len(word) >= n} | {word + "$" for word in read if word}


def restored_words(column: pa.Array, pairs: dict[str, float]) -> tuple[np.ndarray, np.ndarray, list[tuple[str, ...]]]:
    """Word codes, the row of each, and the readings of the words that the codes stand for."""
    found: Pieces = words(column)
    rows = np.repeat(np.arange(len(column)), np.diff(found.rows))
    raw = [w.lower() for w in found.distinct.to_pylist()]
    restored = [readings(w, pairs) for w in raw]
    # Words spelled with spaces: runs of single letters or look-alikes within a row.
    signs = [w if len(w) == 1 or w.isalpha() else PUNCTUATION.sub("", w) for w in raw]
    single = np.array([len(w) == 1 and (w.isalpha() or w in LOOKALIKES) for w in signs], bool)[found.codes] if len(raw) else np.zeros(0, bool)
    joined = np.concatenate([[False], single, [False]])
    same = np.concatenate([[False], rows[1:] == rows[:-1], [False]]) if len(rows) else np.zeros(1, bool)
    starts = np.flatnonzero(joined[1:] & ~(joined[:-1] & same))
    ends = np.flatnonzero(joined[:-1] & ~(joined[1:] & same)) if len(rows) else starts
    starts = starts[starts < len(rows)]
    codes, more_rows = [], []
    for a, b in zip(starts.tolist(), ends[ends > 0].tolist(), strict=True):
        if b - a >= SPACED_LETTERS:
            codes.append(len(restored))
            more_rows.append(rows[a])
            restored.append(readings("".join(signs[c] for c in found.codes[a:b].tolist()), pairs))
    return np.append(found.codes, codes).astype(np.int64), np.append(rows, more_rows).astype(np.int64), restored


def letter_pairs(docs: DataFrame) -> dict[str, float]:
    """Log-probabilities of letter pairs in the plain words of ``docs``; ^ and $ stand for the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in slices(batches):
            found = words(batch["text"])
            times = np.bincount(found.codes, minlength=len(found.distinct)).tolist()
            for word, n in zip(found.distinct.to_pylist(), times, strict=True):
                if word.isalpha():
                    word = f"^{word.lower()}$"
                    for pair in map("".join, zip(word, word[1:], strict=False)):
                        total[pair] += n
        yield pa.RecordBatch.from_pydict({"pair": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})

    # As many rows as pairs of letters, whatever the number of documents.
    counts = {r["pair"]: r["n"] for r in docs.select(F.col("text").cast("string")).mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    after: Counter[str] = Counter()
    for pair, n in counts.items():
        after[pair[0]] += n
    return {pair: math.log(n / after[pair[0]]) for pair, n in counts.items()}


def learn(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Model:
    """Learn letter pairs from all texts, and toxic words from those with a ``toxic`` label of 0 or 1.

    About ``fit_documents`` labels are taken by hash. A feature counts if more of its
    documents are toxic than chance could bring about in as many features as there are.
    Without labels every text scores (nearly) 0.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    share = min(1.0, fit_documents / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most ``fit_documents`` labels or so are broadcast.
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    pairs = letter_pairs(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, rows, restored = restored_words(batch["text"], pairs)
            known: dict[str, int] = {}
            lists = [[known.setdefault(f, len(known)) for f in features(w)] for w in restored]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((f for x in lists for f in x), np.int64, sizes.sum())
            starts = np.cumsum(sizes) - sizes
            own = np.unique(rows * max(len(restored), 1) + codes)
            rows, codes = np.divmod(own, max(len(restored), 1))
            n = sizes[codes]
            index = np.repeat(starts[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            seen = np.unique(np.repeat(rows, n) * max(len(known), 1) + flat[index])
            rows, found = np.divmod(seen, max(len(known), 1))
            toxic = batch["toxic"].to_numpy()[rows]
            counts = [np.bincount(found[toxic == k], minlength=len(known)) for k in (0, 1)]
            yield pa.RecordBatch.from_pydict({"feature": pa.array(list(known), pa.string()), "clean": counts[0], "toxic": counts[1]})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model(pairs, {}, (20.0 if 1 in totals else -20.0, 0.0, 0.0))
    rate = totals[1] / sum(totals.values())
    counts = sample.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(part / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - rate))).otherwise(0)
    # exp(-12) is the chance of one such feature among 160,000, the usual number of them.
    telling = counts.filter((F.col("toxic") > 9 * F.col("clean")) & (surprise > 12)).collect()
    toxic = {r["feature"]: (r["toxic"] + 0.5) / (r["toxic"] + r["clean"] + 1) for r in telling}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = evidence(batch["text"], pairs, toxic)
            yield pa.RecordBatch.from_arrays([batch["toxic"], *map(pa.array, found)], ["toxic", "whole", "share"])

    # Three numbers for each of the labelled documents that were taken.
    rows = np.array(sample.mapInArrow(measure, "toxic long, whole double, share double").collect(), float)
    return Model(pairs, toxic, fit_weights(rows[:, 1:], rows[:, 0]))


def fit_weights(measures: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a small penalty that keeps weights finite."""
    x, weights = np.column_stack([np.ones(len(toxic)), measures]), np.zeros(3)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - chance) - 0.01 * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(3), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def evidence(column: pa.Array, pairs: dict[str, float], toxic: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """How much toxic words weigh in each text, as a whole and for its length (both from 0)."""
    starts = {f[:4] for f in toxic}
    codes, rows, restored = restored_words(column, pairs)
    weight = np.zeros(len(restored))
    for i, read in enumerate(restored):
        if any(word[:4] in starts or word + "$" in toxic for word in read):
            weight[i] = -math.log(1 - max(toxic.get(f, 0.0) for f in features(read)))
    whole = np.bincount(rows, weights=weight[codes], minlength=len(column))
    length = np.maximum(np.bincount(rows, minlength=len(column)), 1)
    return np.log1p(whole), np.log1p(100 * whole / length)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``: the chance that a text is toxic.

    Null and empty texts score as one without toxic words. An earlier column of the name is
    replaced.
    """
    columns = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant, whole, share = model.weights
        for batch in slices(batches):
            found = evidence(batch["text"], model.pairs, model.toxic)
            chance = 1 / (1 + np.exp(-(constant + whole * found[0] + share * found[1])))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(chance)], [*columns, "toxicity"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).mapInArrow(score, f"{fields}, toxicity double")


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with their columns as they were."""
    whole = docs.select("text", F.struct("*").alias("_row"))
    return with_toxicity(whole, learn(docs, labels)).filter(F.col("toxicity") < limit).select("_row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents by their id, kept from learning to measure models on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    score = F.col("toxicity").alias("score")
    return with_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), score, (score >= 0.5).cast("int").alias("predicted"))
