"""Quality filter: a learned decision list over text statistics, in Spark expressions throughout.

Two fixed rules reject short and repetitive texts. For the rest, ordered rules are learned
from labelled documents by sequential covering: a conjunction of thresholds is grown on one
part of the labelled statistics until it covers rejected documents only, pruned on the other
part, and kept if it is precise there; then the next rule is learned from what is left. The
list becomes one conditional expression that Spark evaluates with its own functions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.stored import set_aside
from tripframe.sources.tables import read_table

ALL = 1 << 30  # as a slice length: up to the end
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIT_ROWS = 20_000  # labelled documents that the list is learned from, at most
LEAST_PRECISION = 0.95  # of a rule, on the part that it was not grown on
LEAST_COVERED = 5  # rejected documents of that part that a rule must cover


class Test(NamedTuple):
    """One threshold: the feature is above (or at most) the limit."""

    feature: str
    above: bool
    limit: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns STATISTICS of ``text``, in place of earlier ones; null texts have no words.

    Words are runs of anything but ASCII white space. A three-word window that occurs again
    in its text marks its words as repeated, the first occurrence included; windows are told
    apart by a 64-bit hash.
    """
    trimmed = F.btrim("_text", F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    pairs = F.zip_with("_words", F.slice("_words", 2, F.lit(ALL)), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("_words", 3, F.lit(ALL)), lambda a, b: F.xxhash64(a, b))
    found_again = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.zip_with(
        "_ordered", F.slice("_ordered", 2, F.lit(ALL)), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>"))
    )
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(repeated)), lambda i: F.array(i, i + 1, i + 2)))
    statistics = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate("_text", BLANKS, "")),
        "n_symbols": F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_ordered").isNull(), 0).otherwise(F.size(F.array_distinct(covered))),
    }
    aside, back = set_aside([c for c in docs.columns if c.lower() not in STATISTICS])
    return (
        docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"), *aside)
        .withColumn("_words", words)
        .withColumn("_lines", lines)
        .withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_ordered", F.when(found_again, ordered))
        # As the output of a generator the statistics are computed once: a filter on them is
        # not rewritten into the steps above.
        .select(*back, F.inline(F.array(F.struct(*(statistics[k].cast("long").alias(k) for k in STATISTICS)))))
    )


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What rules may test: shares and means, which don't depend on a text's length."""
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "repeat_share": F.col("n_repeat_words") / n_words,
        "dup_lines_per_word": F.col("n_dup_lines") / n_words,
        "word_length": F.col("word_chars") / n_words,
    }


def learn_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[list[Test]]:
    """Learn ordered rules that reject documents labelled ``quality`` 0.

    ``labels`` (doc_id, quality) is sampled by hash to about ``fit_rows`` rows, which bounds
    the cost of learning and what is broadcast. Documents that the fixed rules reject teach
    nothing. Without labels of both kinds there are no rules.
    """
    labels = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    share = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    text = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(text).filter(~base_failed()).select("quality", (F.pmod("doc_id", F.lit(3)) == 0).alias("held"), *(c.alias(k) for k, c in features().items()))
    rows = rows.groupBy(rows.columns).count().collect()
    table = np.array([[float(x) for x in r] for r in rows]).reshape(-1, 3 + len(features()))
    bad, held, values, times = table[:, 0] == 0, table[:, 1] == 1, table[:, 2:-1], table[:, -1]
    return cover(list(features()), values, bad, held, times)


def cover(names: list[str], values: np.ndarray, bad: np.ndarray, held: np.ndarray, times: np.ndarray) -> list[list[Test]]:
    """Sequential covering over rows of feature ``values`` that occur ``times`` each."""
    tests = []
    for i, name in enumerate(names):
        for kind in (bad, ~bad):
            seen = np.unique(values[kind & ~held, i])
            for low in np.unique(seen[np.linspace(0, len(seen) - 1, 33).astype(int)]) if len(seen) else []:
                above = values[values[:, i] > low, i]
                limit = (low + above.min()) / 2 if len(above) else low
                tests += [Test(name, True, float(limit)), Test(name, False, float(limit))]
    tests = sorted(set(tests))
    passes = np.array([(values[:, names.index(t.feature)] > t.limit) == t.above for t in tests], bool).reshape(len(tests), len(values))
    left, rules = np.ones(len(values), bool), []

    def counts(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return inside @ (times * bad), inside @ (times * ~bad)

    while True:
        grown, inside = [], left & ~held
        while (inside & ~bad).any() and len(tests):
            p0, n0 = counts(inside.astype(float))
            p, n = counts((passes & inside).astype(float))
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), -1.0)
            best = int(np.argmax(gain))
            if not gain[best] > 0:
                break
            grown.append(best)
            inside = inside & passes[best]
        options = []
        for length in range(1, len(grown) + 1):
            p, n = counts((passes[grown[:length]].all(0) & left & held).astype(float))
            options.append(((p - n) / max(p + n, 1), -length, p, n))
        if not options:
            return rules
        _, length, p, n = max(options)
        if p < LEAST_COVERED or p / (p + n) < LEAST_PRECISION:
            return rules
        rules.append([tests[i] for i in grown[:-length]])
        left &= ~passes[grown[:-length]].all(0)


def accepted(rules: list[list[Test]]) -> Column:
    """The decision list as a conditional expression: false at the first rule that holds."""
    values, decision = features(), F
    for rule in rules:
        holds = F.lit(True)
        for t in rule:
            holds &= values[t.feature] > t.limit if t.above else values[t.feature] <= t.limit
        decision = decision.when(holds, False)
    return F.lit(True) if decision is F else decision.otherwise(True)


def judged(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add STATISTICS, base_failed and kept to ``docs``; earlier columns of these names are replaced."""
    rules = learn_rules(docs, labels, fit_rows)
    return with_statistics(docs).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & accepted(rules))


def keep_good_documents(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return judged(whole, labels, fit_rows).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs, read_table(spark, data_dir, "labels")).select("doc_id", *STATISTICS, "base_failed", "kept")
