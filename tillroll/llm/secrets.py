"""Finding credentials in text, with a random forest that removes look-alikes.

Every long string of letters and digits is a candidate, and so is whatever is
assigned to a word for credentials or begins like a known kind of key. The forest judges it
from its length, the transitions between its characters, how much of it is
plain words, the path it was found under and the words beside it. It learns
from labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that name a credential, and words that name something alike but public.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "key", "credential", "auth", "private", "bearer")
PUBLIC_WORDS = (
    "example", "sample", "dummy", "test", "placeholder", "checksum", "sha", "md5", "digest", "hash", "commit",
    "revision", "uuid", "id", "version", "http", "https", "www", "url",
)

FEATURES = [
    "length", "entropy", "digit_share", "capital_share", "class_changes", "letter_runs", "repeats", "word_share",
    "path_public", "before_secret", "before_public", "after_public", "assigned", "quoted",
    "known_prefix",
]

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}={0,2}")
#: A value of any length and characters behind a word for credentials; in quotes it can hold spaces.
#: What stands between the two is bounded, so that the time for a text grows with its length only.
_ASSIGNED = re.compile(
    rf"(?i:(?:{'|'.join(SECRET_WORDS)})[\w\-]{{0,40}}[\"']?\s{{0,10}}(?:=>|:=|[:=])\s{{0,10}}|\bbearer\s{{1,10}})"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"']\S*))"
)
#: How keys of well-known services begin.
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[opsur]_\w{20,}|github_pat_\w{20,}|glpat-[\w\-]{16,}|xox[abeoprs]-[\w\-]{10,}"
    r"|[rs]k_(?:live|test)_\w{10,}|sk-[\w\-]{16,}|AIza[\w\-]{30,}|eyJ[\w\-]{1,2000}\.[\w\-]+\.[\w\-]*)"
)
_LETTERS = re.compile(r"[a-z]{3,}")
_PARTS = re.compile(r"[a-z]+|[0-9]+")
_FINDING = "doc_id long, start_char long, end_char long, features array<double>"


def candidates(text: str | None) -> Iterator[tuple[int, int]]:
    """(start, end) of each string that may be a credential, in order; none overlap.

    These are values assigned to a word for credentials, keys with a known
    beginning, and other strings of 12 characters or more with letters and digits.
    """
    text = text or ""
    found = []
    for m in _ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # not quoted: what ends a clause is not part of it
            end = start + len(m[3].rstrip(",;.)]}\"'"))
        if end > start:
            found.append((start, 0, end))
    found += [(m.start(), 1, m.end()) for m in _KNOWN.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if not m[0].isalpha() and any(c.isalpha() for c in m[0]) and any(c.isdigit() for c in m[0]):
            found.append((m.start(), 2, m.end()))
    reached = 0
    for start, _, end in sorted(found):
        if start >= reached:
            yield start, end
            reached = end


def _class(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(text: str, start: int, end: int, path: str | None, dictionary: set[str]) -> list[float]:
    """FEATURES of the candidate text[start:end]; ``dictionary`` holds lower-case words."""
    own, n = text[start:end], end - start
    counts, classes = Counter(own), [_class(c) for c in own]
    before, after = text[max(0, start - 40) : start].lower(), text[end : end + 24].lower()
    near, later = set(_PARTS.findall(before)), set(_PARTS.findall(after))
    runs = _LETTERS.findall(own.lower())
    return [
        float(n),
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        classes.count(0) / n,
        classes.count(2) / n,
        sum(a != b for a, b in zip(classes, classes[1:])) / n,
        max(map(len, runs), default=0) / n,
        sum(a == b for a, b in zip(own, own[1:])) / n,
        sum(len(r) for r in runs if r in dictionary) / n,
        float(any(w in (path or "").lower() for w in PUBLIC_WORDS[:5])),
        float(any(w in before for w in SECRET_WORDS)),
        float(bool(near & set(PUBLIC_WORDS))),
        float(bool(later & set(PUBLIC_WORDS))),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(before[-1:] in ("'", '"')),
        float(bool(_KNOWN.match(own))),
    ]


def fit_forest(findings: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Learn from ``findings`` (text, start_char, end_char, path, label); label 1 is a credential.

    ``text`` may be an excerpt. Rows with a null text, place or label are ignored.
    """

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = zip(f["text"], f["start_char"], f["end_char"], f["path"])
            features = [describe(t, a, b, p, set(_LETTERS.findall((t[:a] + t[b:]).lower()))) for t, a, b, p in rows]
            yield pd.DataFrame({"features": features, "label": f["label"].astype(float)})

    known = findings.select("text", "start_char", "end_char", "path", "label").dropna(
        subset=["text", "start_char", "end_char", "label"]
    )
    rows = known.mapInPandas(described, "features array<double>, label double")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17)
    return forest.fit(rows.select(array_to_vector("features").alias("features"), "label"))


def find_secrets(
    docs: DataFrame, forest: RandomForestClassificationModel, path: str | None = None, least: float = 0.5
) -> DataFrame:
    """(doc_id, start_char, end_char, probability) of credentials in whole texts of ``docs``.

    ``path`` names the column that tells where a text comes from. Candidates
    that the forest gives a chance below ``least`` are left out. A null or
    empty text has none; a null doc_id is returned as null; equal rows are each
    reported. Other columns are ignored.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for i, (text, where) in enumerate(zip(f["text"], f["path"])):
                spans = list(candidates(text))
                dictionary = set(_LETTERS.findall(text.lower())) if spans else set()
                if spans:
                    dictionary -= {r for a, b in spans for r in _LETTERS.findall(text[a:b].lower())}
                found += [(i, a, b, describe(text, a, b, where, dictionary)) for a, b in spans]
            out = pd.DataFrame(found, columns=["row", "start_char", "end_char", "features"])
            out.insert(0, "doc_id", f["doc_id"].take(out.pop("row").astype("int64")).to_numpy())
            yield out

    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), "text", where.alias("path")).mapInPandas(search, _FINDING)
    judged = forest.transform(rows.withColumn("features", array_to_vector("features")))
    chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "start_char", "end_char", chance.alias("probability")).where(F.col("probability") >= least)
