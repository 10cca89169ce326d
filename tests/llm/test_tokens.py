"""Token encoders, token files, token counts and packing."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripframe.llm import lexicon, packing, token_counts, token_files
from tripframe.llm.frequent import most_frequent
from tripframe.llm.tokens import TextEncoder, tokenizer_file

# Made-up texts of signs on which cutting rules differ.
SIGNS = [*"aA bst'mdrevl  \n\t\r1٣²½é ß İΣς.,!#|$́ 　漢😀\x1c\x85\x0b", "'s", "'ll", " the", "aaaa", "<|endoftext|>", "<|startoftext|>"]


def random_texts(n=3000):
    rng = random.Random(3)
    return [None, "", " ", "'", "'s", *("".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(n))]


def rows_of(ids, offsets):
    return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("ordinary", [False, True])
def test_encoder_equals_the_library(name, ordinary):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = ordinary
    texts = random_texts()
    wanted = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert rows_of(*TextEncoder(tokenizer_file(name), ordinary, remembered=500).encode(pa.array(texts))) == wanted


def test_lexicon_equals_the_library(tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    pairs, library, texts = lexicon.byte_pairs(path), Tokenizer.from_file(path), random_texts()
    for words in ([], [" the", "the", "thing", "things", "a", "aaaa", " ", "ing"]):
        file = os.path.join(tmp_path, f"{len(words)}.npy")
        lexicon.Lexicon.write(file, words, pairs)
        ids, offsets = lexicon.encode_texts(pa.array(texts), pairs, lexicon.Lexicon(file))
        assert rows_of(ids, offsets) == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        data, ends = pairs.decode(ids, offsets)
        assert [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:], strict=False)] == [t or "" for t in texts]


def test_digests_equal_those_of_the_library(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "IDS_AT_ONCE", 50)
    path, texts = tokenizer_file("byte_bpe_50k.json"), random_texts(400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string").repartition(3)
    wanted = []
    for i, encoded in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        listed = ",".join(map(str, encoded.ids)).encode()
        wanted.append((i, len(encoded.ids), *(hashlib.sha256(x).hexdigest() for x in (listed, (texts[i] or "").encode()))))
    for words in (5, 10_000):
        assert sorted(map(tuple, lexicon.encode_digests(docs, path, words).collect())) == wanted
        assert sorted(map(tuple, lexicon.decode_digests(lexicon.with_token_ids(docs, path, words), path).collect())) == wanted
    assert lexicon.encode_digests(docs.limit(0), path).count() == 0


def test_most_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([(str(i), n) for i, n in enumerate([1] * 50 + [7] * 20 + [1000, 900, 10**12])], "word string, n long")
    assert sorted(r.n for r in most_frequent(counts, 30).collect()) == [7] * 20 + [900, 1000, 10**12]
    assert most_frequent(counts, 22).count() == 3 and most_frequent(counts, 2).count() == 2
    assert most_frequent(counts, 100).count() == 73 and most_frequent(counts.limit(0), 5).count() == 0


def test_words_of_the_automaton_share_endings():
    edges, *_ = lexicon.compile_words([b"aing", b"bing", b"cing"])
    assert len(edges) == 6  # three beginnings and one ending


def test_byte_coding_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.decode_bytes(*token_files.encode_bytes(values[:n]), n).tolist() == values[:n].tolist()


ROWS = [(5, "one two"), (3, None), (3, "one two"), (9, ""), (-1, "three " * 500), (None, "x"), (5, "one two")]


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = spark.createDataFrame([(*r, "extra") for r in ROWS], "doc_id long, text string, start string")
    token_files.write_token_files(docs, f"{scratch_dir}/files", tokenizer_file("word_bpe_49k.json"), end=2)
    found = sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -1, 3, 3, 5, 5, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    wanted = sorted([*library.encode(t or "", add_special_tokens=False).ids, 2] for _, t in ROWS)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == wanted


def test_ids_over_16_bits_keep_their_value(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert token_counts.id_type(path, 50256) == "<u2" and token_counts.id_type(path, 70_000) == "<u4"
    blocks = token_counts.flat_token_blocks(spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1), path, 70_000)
    found = token_counts.count_tokens(blocks, 70_000, "<u4").collect()
    assert len(found) == len(ROWS) and all(r.closed for r in found)


@pytest.mark.parametrize("together", [1, 3, 1000])
@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_counts_cross_blocks(spark, monkeypatch, block, together):
    monkeypatch.setattr(token_counts, "BLOCKS_TOGETHER", together)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    blocks = token_counts.flat_token_blocks(docs, tokenizer_file("byte_bpe_50k.json"), 50256, block)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = sorted(token_counts.count_tokens(blocks, 50256).collect(), key=lambda r: r.document)
    assert [(r.doc_id, r.n_tokens) for r in found] == [(i, len(library.encode(t or "").ids)) for i, t in ROWS]


def test_flat_file_without_names_or_last_separator(spark):
    data = np.array([1, 2, 0, 0, 3, 0, 4, 5], "<u2").tobytes()
    for size in (2, 6, 16):
        blocks = [("f", i, bytearray(data[a : a + size])) for i, a in enumerate(range(0, 16, size))]
        found = token_counts.count_tokens(spark.createDataFrame(blocks, "file string, block int, tokens binary"), 0).collect()
        assert sorted((r.start, r.n_tokens, r.closed) for r in found) == [(0, 2, True), (3, 0, True), (4, 1, True), (6, 2, False)]


def best_fit_decreasing(lengths, capacity):
    """Number of sequences when each item, longest first, goes where it leaves the least room."""
    room = []
    for length in sorted(lengths.tolist(), reverse=True):
        at = min((i for i, r in enumerate(room) if r >= length), key=room.__getitem__, default=None)
        if at is None:
            room.append(capacity - length)
        else:
            room[at] -= length
    return len(room)


def test_plan_fills_sequences_and_uses_every_item():
    rng = np.random.default_rng(1)
    for capacity in (1, 10, 100):
        counts = rng.integers(0, 50, capacity + 1)
        counts[0] = 0
        plan, used = packing.packing_plan(counts), np.zeros(capacity + 1, int)
        for times, lengths in plan:
            assert sum(lengths) <= capacity
            np.add.at(used, lengths, times)
        assert used.tolist() == counts.tolist()
        assert sum(t for t, _ in plan) <= best_fit_decreasing(np.repeat(np.arange(capacity + 1), counts), capacity)


def test_pack_places_items_without_gaps(spark):
    rows = [(i, length, "x", "y", i) for i, length in enumerate([5, 5, 5, 3, 2, 7, 0, None, 10, 5])]
    items = spark.createDataFrame(rows, "id int, length int, count string, _part string, rank int")
    rows = packing.pack(items, ["id"], 10).collect()
    assert all((r["count"], r._part, r["rank"]) == ("x", "y", r.id) for r in rows)
    placed = sorted((r.sequence_id, r.offset, r.length) for r in rows if r.sequence_id is not None)
    assert len(rows) == 10 and len(placed) == 8 and len({s for s, *_ in placed}) == 5
    for a, b in zip(placed, placed[1:], strict=False):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)
    with pytest.raises(ValueError):
        packing.pack(items, ["id"], 9)


def test_long_documents_are_cut_with_the_short_piece_first(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, " a" * 24), (2, None), (3, " a" * 9)], "doc_id long, text string")
    found = sorted(packing.token_pieces(docs, path, capacity=10).collect())
    assert [(r.doc_id, r.piece, r.start, r.length) for r in found] == [(1, 0, 0, 5), (1, 1, 5, 10), (1, 2, 15, 10), (2, 0, 0, 1), (3, 0, 0, 10)]
    assert found[3].ids_crc32 == zlib.crc32(bytes(4))
