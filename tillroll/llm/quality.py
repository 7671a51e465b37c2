"""Quality rules: a document is judged from its statistics by boosted trees.

The trees learn from labelled documents. More symbols, repeated lines,
repeated phrases or capitals can only lower a document's score, whatever the
sample says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import boosting, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_stops"]

#: Direction in which each feature may move the score (0: any).
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "words_per_line": 0,
    "distinct_word_share": 0,
    "capital_share": -1,
    "digit_share": 0,
    "stops_per_word": 0,
}

_WHITE = " \t\n\r\v\f"
_CAPITALS = np.zeros(256, bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True


def count_text(text: str | None, hashes: words.WordHashes) -> tuple[int, ...]:
    """COUNTS and MORE of one whole text; all 0 for a null or blank one.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside three-word windows that occur twice or more.
    """
    text = text or ""
    raw = text.encode()
    own = raw.split()
    n = len(own)
    if not n:
        return (0,) * (len(COUNTS) + len(MORE))
    if len(hashes) > 300_000:
        hashes.clear()
    coded = np.fromiter(map(hashes.__getitem__, own), np.uint64, n)
    repeats = 0
    if n > 3:
        windows = words.mix(words.mix(coded[:-2]) * np.uint64(3) + coded[1:-1]) * np.uint64(5) + coded[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        often = np.zeros(n, bool)
        twice = np.zeros(n - 2, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for i in range(3):
            often[i : n - 2 + i] |= twice
        repeats = int(often.sum())
    lines = [x for x in text.split("\n") if x.strip(_WHITE)]
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return (
        n,
        len(text) - sum(text.count(c) for c in _WHITE),
        int(bytes_[list(b"#*$%&|<>")].sum()),
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        len(np.unique(coded)),
        int(bytes_[_CAPITALS].sum()),
        int(bytes_[_DIGITS].sum()),
        int(bytes_[list(b".!?")].sum()),
    )


def features(counts: pd.DataFrame) -> np.ndarray:
    """The trees' inputs from a text's counts, in the order of FEATURES."""
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    columns = [
        np.log1p(counts["n_words"]),
        counts["word_chars"] / n,
        counts["n_symbols"] / n,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / n,
        n / np.maximum(counts["n_lines"], 1),
        counts["n_distinct_words"] / n,
        counts["n_capitals"] / chars,
        counts["n_digits"] / chars,
        counts["n_stops"] / n,
    ]
    return np.stack([np.asarray(c, float) for c in columns], axis=1)


def _counted(texts: pd.Series, hashes: words.WordHashes) -> pd.DataFrame:
    return pd.DataFrame([count_text(t, hashes) for t in texts], columns=COUNTS + MORE, dtype="int64")


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> boosting.Trees:
    """Learn from about ``most_labelled`` labelled documents at most.

    ``labels`` has doc_id and quality (1 good, 0 bad); null ids or labels are
    ignored and the lower of contradicting labels counts. The sample is taken
    by a hash of doc_id, so it is the same in every run. Without labelled
    documents the rules keep every document.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    parts = -(-max(1, known.count()) // most_labelled)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = words.WordHashes()
        for f in frames:
            yield _counted(f["text"], hashes).assign(quality=f["quality"].to_numpy())

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    schema = ", ".join(f"{c} long" for c in [*COUNTS, *MORE, "quality"])
    # Rows that share a doc_id could exceed the sample's bound; a second one holds for rows.
    counted = texts.select("text", "quality").mapInPandas(count, schema).limit(2 * most_labelled).toPandas()
    counted = counted.sort_values(counted.columns.tolist())
    signs = np.array(list(FEATURES.values()))
    return boosting.fit(features(counted), counted["quality"].to_numpy(float), signs)


def judge(docs: DataFrame, rules: boosting.Trees, min_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``docs`` with COUNTS, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rule with fewer than ``min_words`` words, or with
    more than ``most_repeated`` percent of them in repeated three-word windows;
    a null text has no words. ``score`` is the trees' log-odds that a document
    is good; ``kept`` ones pass the base rule and score 0 or more. Columns of
    the same names are replaced.
    """
    fields = ", ".join([*(f"{c}: bigint" for c in COUNTS), "score: double"])

    @F.pandas_udf(f"struct<{fields}>")
    def judged(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = words.WordHashes()
        for texts in frames:
            counts = _counted(texts, hashes)
            yield counts[COUNTS].assign(score=rules.score(features(counts)))

    added = [*COUNTS, "base_failed", "score", "kept"]
    rows = docs.drop(*added, "_judged").withColumn("_judged", judged("text"))
    rows = rows.select("*", "_judged.*").drop("_judged")
    repeated = 100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | repeated)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0))
