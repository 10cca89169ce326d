"""Near-duplicate groups and repeated passages."""

import random

import numpy as np
import pyarrow as pa

from tripframe.llm import passages, simhash
from tripframe.llm.components import connected_components


def word(rng):
    return "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))


def brute_force(prints):
    """Smallest index of each fingerprint's component, over all pairs."""
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    return simhash.forest(a, b, len(prints))


def made_up_prints():
    """Distinct random fingerprints and a dense family around one of them."""
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 100, dtype=np.uint64)
    family = [base[0] ^ np.uint64(sum(1 << int(4 * b) for b in rng.choice(14, rng.integers(0, 5), replace=False))) for _ in range(500)]
    return np.unique(np.concatenate([base, np.array(family), base[:20] ^ np.uint64(5), base[:5] ^ np.uint64(7 << 60)]))


def test_links_connect_what_all_pairs_connect(spark):
    prints = made_up_prints()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    frame = spark.createDataFrame([(p,) for p in place], "fingerprint long")
    for limit in (20_000, 30):  # 30: the family's groups are split further
        found = simhash.links(frame, group_limit=limit).collect()
        low = simhash.forest(np.array([place[r.a] for r in found]), np.array([place[r.b] for r in found]), len(prints))
        assert low.tolist() == brute_force(prints).tolist()


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (99, 100)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_short_texts():
    import xxhash

    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint("Ä b".encode()) == xxhash.xxh64_intdigest("Ä b".encode(), 42)
    assert simhash.fingerprint(b"A  b\tc") == xxhash.xxh64_intdigest(b"a b c", 42)


def test_fingerprint_takes_the_majority_of_all_shingles():
    import xxhash

    rng = random.Random(5)
    for n in (3, 4, 5, 40):
        words = [word(rng) for _ in range(n)] + ["twice"] * 4
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
        assert simhash.fingerprint(" ".join(words).upper().encode()) == sum(1 << b for b in range(64) if bits[b])


def test_one_of_each_group_stays(spark):
    rng = random.Random(1)
    long = [word(rng) for _ in range(400)]
    near = " ".join([*long[:-1], "other"])
    rows = [(4, " ".join(long)), (2, near), (7, " ".join(long)), (7, " ".join(long)), (7, "quite another text"), (1, None), (9, ""), (None, "no number here at all")]
    docs = spark.createDataFrame([(*r, i, "x", "y") for i, r in enumerate(rows)], "doc_id long, text string, fingerprint int, a string, _b string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "no number here at all"), (2, near), (7, "quite another text")]
    assert [r.doc_id for r in kept.collect() if not r.text] == [1]


def test_copied_passages_are_cut_from_later_documents(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(word(rng) for _ in range(n))
    copied, phrase = text(70), text(6)
    rows = [(1, f"{text(30)} {copied} {text(30)}"), (2, f"{text(9)}\n{copied}"), (3, copied), (4, f"{text(99)} {phrase}"), (5, f"{phrase} {text(99)}"), (6, None), (7, ""), (None, text(80))]
    docs = spark.createDataFrame([(*r, "x", 5, "y") for r in rows], "doc_id long, text string, removed string, doc int, _0 string")
    cut = passages.cut_repeated_passages(docs)
    assert cut.columns == ["doc_id", "text", "doc", "_0", "removed_words", "removed"]
    found = {r.doc_id: r for r in cut.collect()}
    assert all((r.doc, r._0) == (5, "y") for r in found.values())
    for i, old in rows:
        if i in (2, 3):
            assert found[i].removed_words > 45 and len(found[i].text) < len(old) - 250
            kept = old
            for span in reversed(found[i].removed):
                kept = kept[: span.begin] + kept[span.end :]
            assert kept == found[i].text
        else:
            assert found[i].text == old and found[i].removed == []


def test_documents_without_id_give_way_to_all_others(spark):
    rng = random.Random(6)
    copied = " ".join(word(rng) for _ in range(80))
    rows = [(None, f"{copied} end"), (10**15, copied), (None, f"{copied} end")]
    found = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.removed_words > 60 for r in sorted(found, key=lambda r: r.doc_id is None)] == [False, True, True]


def test_cut_words_lie_in_runs_that_an_earlier_document_has(spark):
    rng = random.Random(7)
    source = [[word(rng) for _ in range(120)] for _ in range(6)]
    docs = []
    for _ in range(25):
        parts = []
        for _ in range(4):
            own, start, n = rng.choice(source), rng.randrange(60), rng.choice([5, 12, 20, 55])
            parts += own[start : start + n] + [word(rng) for _ in range(9)]
        docs.append(parts)
    n = passages.PASSAGE_WORDS
    found = passages.cut_repeated_passages(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"))
    removed = {r.doc_id: r.removed for r in found.collect()}
    long_runs = 0
    for i, doc in enumerate(docs):
        shared = {tuple(d[k : k + n]) for d in docs[:i] for k in range(len(d) - n + 1)}
        common = np.zeros(len(doc) + 1, bool)
        for k in range(len(doc) - n + 1):
            common[k : k + n] |= tuple(doc[k : k + n]) in shared
        starts = np.cumsum([0, *(len(w) + 1 for w in doc)])[:-1]
        cut = np.zeros(len(doc) + 1, bool)
        for span in removed[i]:
            cut[:-1] |= (span.begin <= starts) & (starts < span.end)
        assert not (cut & ~common).any()
        passages_of_51 = {tuple(d[k : k + 51]) for d in docs[:i] for k in range(len(d) - 50)}
        for k in range(len(doc) - 50):
            if tuple(doc[k : k + 51]) in passages_of_51:
                long_runs += 1
                assert cut[k : k + 51].mean() > 0.6
    assert long_runs > 5


def test_runs_of_a_batch_stay_in_their_rows():
    rng = random.Random(8)
    copied = " ".join(word(rng) for _ in range(60))
    data = np.frombuffer(copied.encode(), np.uint8)
    starts, words = passages.chunk_starts(data, np.array([0, len(data)]))
    found = passages.windows(starts, words, np.zeros(len(starts), int), 16)
    assert len(np.unique(found, axis=0)) == len(found)
    marks = passages.digests(data, starts, found).tolist()
    # Neighbouring rows that are repeated whole are two runs, and marks of one row say nothing of another.
    batch = pa.RecordBatch.from_pydict({"t": [copied, copied, copied, "", " ", None], "marked": pa.array([marks, marks, [0], marks, marks, marks], pa.list_(pa.int64()))})
    assert passages.repeated_runs(batch, "t", 16) == [[(0, len(data), 60)]] * 2 + [[]] * 4
    assert passages.repeated_runs(batch.slice(3), "t", 16) == [[], [], []]


def test_rows_of_one_id_are_cut_apart(spark):
    rng = random.Random(9)
    copied = " ".join(word(rng) for _ in range(70))
    rows = [(1, copied), (2, copied), (2, None), (2, ""), (2, "short"), (2, copied)]
    found = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text is None, r.text or "", r.removed_words) for r in found) == [(1, False, copied, 0), (2, False, "", 0), (2, False, "", 70), (2, False, "", 70), (2, False, "short", 0), (2, True, "", 0)]


def test_phrases_of_many_documents_are_no_passage(spark):
    rng = random.Random(4)
    words = [word(rng) for _ in range(90)]
    # Each 14 words in a row stand in some earlier document, but no earlier one has 16.
    rows = [(i, " ".join([word(rng), *words[i : i + 14], word(rng)])) for i in range(77)] + [(100, " ".join(words))]
    found = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("removed_words > 0").count() == 0


def test_chunks_do_not_depend_on_what_lies_beside():
    rng = random.Random(3)
    texts = [" ".join(word(rng) for _ in range(50)).encode() for _ in range(5)]
    ends = np.cumsum([0, *map(len, texts)])
    together, _ = passages.chunk_starts(np.frombuffer(b"".join(texts), np.uint8), ends)
    alone = [passages.chunk_starts(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] + a for t, a in zip(texts, ends, strict=False)]
    assert together.tolist() == np.concatenate(alone).tolist()
