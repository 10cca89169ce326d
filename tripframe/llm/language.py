"""Language identification by a linear-chain conditional random field over words.

Every word is labelled in its context, so that code-switched texts keep their languages
apart. A word's score for a language sums learned weights of the word itself, of its
beginnings and endings and of the letter groups in it; learned transitions tie neighbours
together, and the forward-backward algorithm gives each word's label probabilities. A text's
language is the one with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.stored import stored
from tripframe.llm.text import flat, slices, words
from tripframe.llm.toxicity import held_out
from tripframe.sources.tables import read_table

LANGUAGE_DOCUMENTS = 150  # labelled texts of each language that the model is learned from, at most
TOGETHER = 6  # learning texts joined to one code-switched sequence
STEPS = 15  # of gradient ascent
BUCKETS = 1 << 16  # of hashed features
STRIDE = 64  # words of a block; blocks of all texts advance together
NUMBERS_AT_ONCE = 1 << 21  # in each array over blocks; more languages mean fewer blocks at once
LEARNING_TASKS = 6
UNKNOWN = "und"

MIX = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Model(NamedTuple):
    """``weights[feature, language]`` and ``transitions[from, to]``, both logarithmic."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the distinct words end to end, and each word's offset.

    A word in lower case stands between two spaces; groups of two to four bytes are features,
    which makes those with a space its affixes, and so is the whole word.
    """
    marked = pc.binary_join_element_wise("", pc.utf8_lower(distinct.cast(pa.string())), "", " ")
    data, offsets = flat(marked)
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    value = data.astype(np.uint64) + np.uint64(1)
    whole = np.add.reduceat(value * MIX[position % 64], offsets[:-1]) if len(distinct) else np.zeros(0, np.uint64)
    features = np.empty((len(data), 4), np.int64)
    group = value * MIX[0]
    features[:, 0] = 0
    for n in (2, 3, 4):
        group[: 1 - n] += value[n - 1 :] * MIX[n - 1]
        features[:, n - 1] = np.where(left >= n, (group * MIX[-n]) >> np.uint64(48), 0)
    features[offsets[:-1], 0] = (whole * MIX[-1]) >> np.uint64(48)
    features[features >= BUCKETS] = 0
    return features.ravel(), 4 * offsets


def emissions(features: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each distinct word for each language; feature 0 is none."""
    if len(offsets) < 2:
        return np.zeros((0, weights.shape[1]), weights.dtype)
    return np.stack([np.add.reduceat(column[features], offsets[:-1]) for column in weights.T.copy()], axis=1)


class Stretch(NamedTuple):
    """``chance[word, language]`` of consecutive words, and the expected number of each transition to them."""

    words: slice
    chance: np.ndarray
    changes: np.ndarray


def scaled(values: np.ndarray, axis: int | tuple[int, ...] = 1) -> np.ndarray:
    """Divide by the sums, which no label's probability depends on, so that long products stay in range."""
    return values / np.maximum(values.sum(axis, keepdims=True), 1e-300)


def ranked(starts: np.ndarray) -> Iterator[np.ndarray]:
    """Places in runs that begin where ``starts`` is true: all first ones, then all second ones, and so on."""
    place = np.arange(len(starts))
    rank = place - np.maximum.accumulate(np.where(starts, place, 0))
    order = np.argsort(rank, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(rank[order])) + 1)


def forward_backward(scores: np.ndarray, codes: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> Iterator[Stretch]:
    """Label all words, some after others; word i scores ``scores[codes[i]]``, ``rows`` are the offsets of the texts.

    Texts are cut into blocks. The product of each block's steps is found for many blocks at
    once and carried from block to block within the texts, forward and then backward, and the
    blocks are filled in side by side. Only one vector of each direction is kept for a block,
    so memory hardly depends on the length of a text or the number of languages.
    """
    step, k = np.exp(transitions), len(transitions)
    blocks = -(-np.diff(rows) // STRIDE)
    text = np.repeat(np.arange(len(blocks)), blocks)
    if not len(text):
        return
    first = np.append(True, text[1:] != text[:-1])
    last = np.append(first[1:], True)
    start = rows[text] + STRIDE * (np.arange(len(text)) - (np.cumsum(blocks) - blocks)[text])
    size = np.minimum(STRIDE, rows[text + 1] - start)
    together = max(1, NUMBERS_AT_ONCE // (STRIDE * k + k * k))
    groups = [slice(a, min(a + together, len(text))) for a in range(0, len(text), together)]
    likely = np.exp(scores - scores.max(1, keepdims=True))

    def seen(group: slice) -> tuple[np.ndarray, np.ndarray]:
        real = np.arange(STRIDE) < size[group, None]
        at = np.where(real, start[group, None] + np.arange(STRIDE), 0)
        return real, np.where(real[:, :, None], likely[codes[at]], 1.0)

    def products(group: slice) -> np.ndarray:
        real, own = seen(group)
        product = np.broadcast_to(np.eye(k), (len(own), k, k)).copy()
        for t in range(STRIDE):
            product = np.where(real[:, t, None, None], scaled((product @ step) * own[:, t, None, :], (1, 2)), product)
        return product

    enter, leave = np.full((len(text) + 1, k), 1.0 / k), np.ones((len(text), k))
    for group in groups:
        product = products(group)
        begins = first[group].copy()
        begins[0] = True
        for at in ranked(begins):
            at = at[~last[group][at]]
            enter[group.start + at + 1] = scaled(np.einsum("bi,bij->bj", enter[group.start + at], product[at]))
    for group in reversed(groups):
        product = product if len(groups) == 1 else products(group)
        ends = last[group][::-1].copy()
        ends[0] = True
        for at in ranked(ends):
            at = len(ends) - 1 - at
            at = at[~first[group][at]]
            leave[group.start + at - 1] = scaled(np.einsum("bij,bj->bi", product[at], leave[group.start + at]))

    for group in groups:
        real, own = seen(group)
        before, forward, behind = (np.empty(own.shape) for _ in range(3))
        state = enter[group]
        for t in range(STRIDE):
            before[:, t] = state
            forward[:, t] = state = scaled((state @ step) * own[:, t])
        state = leave[group]
        for t in range(STRIDE - 1, -1, -1):
            behind[:, t] = state
            state = np.where(real[:, t, None], scaled((state * own[:, t]) @ step.T), state)
        follows = real.copy()
        follows[first[group], 0] = False
        earlier, ahead = before[follows], (own * behind)[follows]
        whole = ((earlier @ step) * ahead).sum(1, keepdims=True)
        end = group.stop - 1
        yield Stretch(slice(int(start[group.start]), int(start[end] + size[end])), scaled((forward * behind)[real]), step * ((earlier / whole).T @ ahead))


def learning_texts(docs: DataFrame, language_documents: int) -> DataFrame:
    """Up to ``language_documents`` different texts of each language by hash, whole: text, lang.

    Texts need a letter to count. Rare languages get as many as common ones, if they have them.
    """
    known = docs.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    # Twice as many as needed pass, so that few rows are sorted and chance leaves enough.
    few = F.pmod("key", F.lit(1_000_000_000)) < 2e9 * language_documents / F.col("texts")
    likely = known.join(F.broadcast(sizes), "lang").filter(few).dropDuplicates(["lang", "key"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    return likely.withColumn("place", place).filter(F.col("place") <= language_documents).select("text", "lang")


def learn(docs: DataFrame, language_documents: int = LANGUAGE_DOCUMENTS) -> Model | None:
    """Learn from ``text`` and ``lang`` of documents; None without a labelled text.

    Up to ``language_documents`` texts of each language are learned from, whole. Several are joined
    to a sequence, in which the language changes where one text ends and the next begins. The texts
    stay in Spark: each step of the ascent sums the slopes up in tasks, and the driver receives
    only these.
    """
    mixed = F.xxhash64("text", F.lit(1))
    sample = stored(learning_texts(docs, language_documents).repartition(LEARNING_TASKS, mixed).sortWithinPartitions(mixed), "learning-texts")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        return None
    k = len(languages)
    weights, transitions = np.zeros((BUCKETS, k)), np.zeros((k, k))
    squares, moved = np.full((BUCKETS, k), 1e-3), np.full((k, k), 1e-3)
    for _ in range(STEPS):
        model = Model(languages, weights.astype(np.float32), transitions)
        slope, turn = -0.01 * weights, -0.01 * transitions
        for row in sample.mapInArrow(lambda batches, model=model: slopes(batches, model), "slope binary, turn binary").collect():
            slope += np.frombuffer(row["slope"], np.float32).reshape(slope.shape)
            turn += np.frombuffer(row["turn"]).reshape(turn.shape)
        squares += slope**2
        moved += turn**2
        weights += 0.3 * slope / np.sqrt(squares)
        transitions += 0.5 * turn / np.sqrt(moved)
    return Model(languages, weights.astype(np.float32), transitions)


def slopes(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Observed less expected counts of features and transitions over the labelled texts of a task."""
    k = len(model.languages)
    slope, turn = np.zeros((BUCKETS, k)), np.zeros((k, k))
    for batch in slices(batches):
        found = words(batch["text"])
        features, offsets = word_features(found.distinct)
        label = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        gold = np.repeat(label, np.diff(found.rows))
        rows = np.unique(np.append(found.rows[::TOGETHER], found.rows[-1]))
        inner = np.setdiff1d(np.arange(1, len(gold)), rows)
        np.add.at(turn, (gold[inner - 1], gold[inner]), 1)
        error = np.zeros((len(found.distinct), k))
        np.add.at(error, (found.codes, gold), 1)
        for part in forward_backward(emissions(features, offsets, model.weights), found.codes, rows, model.transitions):
            turn -= part.changes
            for language, chance in enumerate(part.chance.T):
                error[:, language] -= np.bincount(found.codes[part.words], weights=chance, minlength=len(error))
        owner, used = np.repeat(np.arange(len(error)), np.diff(offsets)), features > 0
        for language in range(k):
            slope[:, language] += np.bincount(features[used], weights=error[owner[used], language], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (slope.astype(np.float32), turn)], ["slope", "turn"])


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_runs to ``docs``.

    ``lang_runs`` lists stretches of words of one language: lang and n_words. A null text or
    one without a letter has language ``und``, score 0 and no runs, and so has every text
    without a model. Earlier columns of these names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_runs"]
    columns = [c for c in docs.columns if c not in added]
    runs_type = pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            written = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            if model is None:
                names, score, runs = [UNKNOWN] * len(written), np.zeros(len(written)), [[]] * len(written)
            else:
                names, score, runs = predict(pc.if_else(written, batch["text"], ""), model)
                names = pc.if_else(written, pa.array(names), UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(names, pa.string()), pa.array(score), pa.array(runs, runs_type)], [*columns, *added]
            )

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).mapInArrow(label, f"{fields}, lang_pred string, lang_score double, lang_runs array<struct<lang: string, n_words: long>>")


def predict(column: pa.Array, model: Model) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    """Language, score and runs of each text; texts without words score 0."""
    found = words(column)
    text, best = np.repeat(np.arange(len(column)), np.diff(found.rows)), np.zeros(len(found.codes), np.int32)
    sums = np.zeros((len(column), len(model.languages)))
    for part in forward_backward(emissions(*word_features(found.distinct), model.weights), found.codes, found.rows, model.transitions):
        best[part.words] = part.chance.argmax(1)
        for language, chance in enumerate(part.chance.T):
            sums[:, language] += np.bincount(text[part.words], weights=chance, minlength=len(column))
    means = sums / np.maximum(np.diff(found.rows), 1)[:, None]
    ends = np.flatnonzero(np.append((best[1:] != best[:-1]) | (text[1:] != text[:-1]), True)[: len(best)])
    runs: list[list[dict]] = [[] for _ in range(len(column))]
    for row, lang, size in zip(text[ends].tolist(), best[ends].tolist(), np.diff(ends, prepend=-1).tolist(), strict=True):
        runs[row].append({"lang": model.languages[lang], "n_words": size})
    return [model.languages[i] for i in means.argmax(1)], np.minimum(means.max(1), 1.0), runs


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document by a model of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.filter(~held_out()).select("text", "lang"))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_runs")
