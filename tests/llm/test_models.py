"""Quality rules, toxicity and language: brute-force versions and held-out accuracy."""

import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripframe.llm import language, quality_rules, toxicity


def statistics(text):
    words = (text or "").encode().split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_of_odd_texts(spark):
    texts = [None, "", "\n", " a b c a b c\n\n x \n x \n", "a a a a a", "é#|é\tü\x0b x", "one two", "a b c d a b c"]
    docs = spark.createDataFrame([(t, i, "x", [i]) for i, t in enumerate(texts)], "text string, N_words int, _text string, _words array<int>")
    found = quality_rules.with_statistics(docs).collect()
    assert [tuple(r)[3:] for r in found] == [statistics(t) for t in texts]
    assert [(r.text, r._text, r._words) for r in found] == [(t, "x", [i]) for i, t in enumerate(texts)]


def test_rules_separate_what_thresholds_can():
    rng = np.random.default_rng(0)
    values = rng.random((2000, 2))
    bad = (values[:, 0] > 0.8) | ((values[:, 0] < 0.3) & (values[:, 1] > 0.6))
    rules = quality_rules.cover(["x", "y"], values, bad, np.arange(2000) % 3 == 0, np.ones(2000))
    x = dict(zip("xy", values.T, strict=True))
    rejected = np.any([np.all([(x[t.feature] > t.limit) == t.above for t in rule], axis=0) for rule in rules], axis=0)
    assert (rejected == bad).mean() > 0.95 and len(rules) >= 2


def test_quality_rules_agree_with_labels(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_rules.judged(docs, labels).filter("not base_failed").join(labels, "doc_id")
    assert found.filter("kept = (quality = 0)").count() <= 0.02 * found.count()
    assert "PythonUDF" not in found._jdf.queryExecution().toString() and "MapIn" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("module", [quality_rules.keep_good_documents, toxicity.drop_toxic_documents])
def test_filters_on_tables_without_rows_or_labels(spark, module):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, "a"), (1, words, "a"), (None, words, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(map(str, module(docs, labels).collect())) == sorted(map(str, docs.collect()))
    assert module(docs.limit(0), labels).count() == 0


def test_restored_words():
    pairs = Counter()
    for w in ["idiot", "loser", "stupid", "hello", "worthless", "moron", "look"] * 3:
        for a, b in itertools.pairwise(f"^{w}$"):
            pairs[a + b] += 1
    pairs = {p: float(np.log(n / 30)) for p, n in pairs.items()}
    made_up = {"1d10t": "idiot", "l0ser!!": "loser", "looooser": "loser", "l.o.s.e.r": "loser", "m0r0n,": "moron", "hello": "hello", "look.": "look", "###": "", "": ""}
    assert {w: toxicity.restore(w, pairs) for w in made_up} == made_up


def letter_model(words):
    pairs = Counter(a + b for w in words for a, b in itertools.pairwise(f"^{w}$"))
    after = Counter(a for w in words for a in f"^{w}")
    return {p: float(np.log(n / after[p[0]])) for p, n in pairs.items()}


def test_lookalikes_at_edges_and_doubled_letters():
    pairs = letter_model(["idiot", "stupid", "asshole", "ass", "nazi", "hello", "look", "loser", "shit"])
    made_up = {"1diot": "idiot", "!diot,": "idiot", "$tupid": "stupid", "@sshole": "asshole", "(@ss)": "ass", "a$$": "ass", "naz!": "nazi", "shi7": "shit", "idiiot": "idiot", "hello!": "hello", "look": "look"}
    assert {w: toxicity.restore(w, pairs) for w in made_up} == made_up
    assert "loser" in toxicity.readings("3loser", pairs) and "loser" in toxicity.readings("@loser", pairs)


def test_decoder_finds_the_best_of_all_paths():
    letters, signs = "abeilost", "0134!$@."
    rng = np.random.default_rng(4)
    pairs = {a + b: float(-5 * rng.random()) for a in "^" + letters for b in letters + "$"}
    # Made-up words with a sign inside; each sign is a letter it looks like, or left out where that is allowed.
    for _ in range(300):
        inner = "".join(rng.choice(list(letters + signs), rng.integers(1, 6)))
        word = f"{rng.choice(list(letters))}{inner}{rng.choice(list(signs))}{rng.choice(list(letters))}"
        options = []
        for i, sign in enumerate(word):
            own = [(sign, 0.0)] if sign.isalpha() else [(c, toxicity.SIGN_COST) for c in toxicity.LOOKALIKES.get(sign, "")]
            run = max(n for n in range(1, len(word) + 1) if any(a <= i < a + n and word[a : a + n] == sign * n for a in range(len(word))))
            if (i > 0 and word[i - 1] == sign) or not sign.isalnum() or not own:
                own.append(("", toxicity.DOUBLED_COST if own and run == 2 else toxicity.SILENT_COST))
            options.append(own)

        def score(path):
            text = "".join(c for c, _ in path)
            return sum(pairs.get(a + b, toxicity.UNSEEN) for a, b in itertools.pairwise(f"^{text}$")) - sum(cost for _, cost in path), text

        assert toxicity.restore(word, pairs) == max(map(score, itertools.product(*options)))[1]


def test_words_spelled_with_spaces_and_lookalikes():
    pairs = letter_model(["idiot", "loser", "you"])
    made_up = ["you i d 1 0 t.", "1 0 5 7 1", "l 0 s e r", "l 0", "s e r"]
    codes, rows, restored = toxicity.restored_words(pa.array(made_up), pairs)
    found = {(row, word) for code, row in zip(codes.tolist(), rows.tolist(), strict=True) for word in restored[code] if len(word) > 3}
    assert found == {(0, "idiot"), (2, "loser")}


def test_letter_pairs_of_texts_without_labels_count(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, "жук"), (None, "xyz"), (3, None)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert {"ab", "жу", "xy"} <= set(model.pairs)


def test_toxicity_on_documents_kept_from_learning(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.filter("held_out").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


@pytest.mark.parametrize("at_once", [1, 40, 10_000])
def test_forward_backward_equals_all_paths(monkeypatch, at_once):
    monkeypatch.setattr(language, "STRIDE", 2)
    monkeypatch.setattr(language, "NUMBERS_AT_ONCE", at_once)
    rng = np.random.default_rng(0)
    scores, steps, rows = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), [0, 5, 5, 7]
    codes = np.array([3, 0, 1, 6, 2, 5, 4])
    parts = list(language.forward_backward(scores, codes, np.array(rows), steps))
    found, wanted = np.concatenate([p.chance for p in parts]), np.zeros((7, 3))
    assert [p.words.start for p in parts] == [0, *(p.words.stop for p in parts[:-1])] and parts[-1].words.stop == 7
    changes = np.zeros((3, 3))
    for a, b in [(0, 5), (5, 7)]:
        own, paths = np.zeros((3, 3)), list(itertools.product(range(3), repeat=b - a))
        whole = 0
        for path in paths:
            weight = sum(scores[codes[a + i], x] for i, x in enumerate(path)) + sum(steps[x, y] for x, y in itertools.pairwise(path))
            weight = np.exp(weight) * np.exp(steps)[:, path[0]].sum()
            whole += weight
            for i, x in enumerate(path):
                wanted[a + i, x] += weight
            for x, y in itertools.pairwise(path):
                own[x, y] += weight
        changes += own / whole
    assert np.allclose(found, wanted / wanted.sum(1, keepdims=True))
    assert np.allclose(sum(p.changes for p in parts), changes)


def test_many_languages_and_a_long_text_take_little_memory():
    languages = [f"l{i:02d}" for i in range(50)]
    rng = np.random.default_rng(1)
    model = language.Model(languages, rng.normal(size=(language.BUCKETS, 50)).astype(np.float32), np.eye(50))
    text = pa.array([" ".join(f"word{i % 9973}" for i in range(1_000_000))])  # 9 MB; all its labels at once would take 400 MB
    tracemalloc.start()
    names, score, runs = language.predict(text, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names[0] in languages and 0 < score[0] <= 1 and sum(r["n_words"] for r in runs[0]) == 1_000_000
    assert peak < 600e6


def test_rare_languages_and_labels_are_learned(spark):
    # Made-up texts: most without a label, one language in a few rows, one in long texts only.
    plain = spark.range(30_000).selectExpr("concat('some words ', id) as text", "if(id % 100 = 0, 'en', null) as lang")
    rare = spark.range(5).selectExpr("concat('einige worte ', id) as text", "'de' as lang")
    long = spark.range(2).selectExpr("concat(id, repeat(' quelques mots', 1000)) as text", "'fr' as lang")
    copies = spark.range(500).selectExpr("'the same' as text", "'en' as lang")
    docs = plain.union(rare).union(long).union(copies)
    taken = language.learning_texts(docs, 20).distinct().groupBy("lang").count().collect()
    assert dict(map(tuple, taken)) == {"en": 20, "de": 5, "fr": 2}
    assert language.learning_texts(docs, 20).filter("length(text) > 10000").count() == 2  # none is cut
    assert language.learn(docs).languages == ["de", "en", "fr"]


def test_languages_held_out_and_mixed(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = language.learn(docs.filter(~toxicity.held_out()))
    found = language.with_language(docs.filter(toxicity.held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    english, german = (docs.filter(f"lang = '{x}' and n_chars between 600 and 2000").orderBy("doc_id").first().text for x in ("en", "de"))
    odd = [(1, None), (2, ""), (3, "12 !!"), (4, f"{english} {german}")]
    rows = sorted(language.with_language(spark.createDataFrame(odd, "lang_pred int, text string").withColumnRenamed("lang_pred", "id"), model).collect())
    assert [(r.lang_pred, r.lang_score) for r in rows[:3]] == [("und", 0.0)] * 3
    long_runs = [r.lang for r in rows[3].lang_runs if r.n_words > 60]
    assert long_runs[0] == "en" and long_runs[-1] == "de"
    assert language.learn(docs.limit(0)) is None
    assert language.with_language(docs.limit(5), None).filter("lang_pred = 'und'").count() == 5
