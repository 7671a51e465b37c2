"""Corpus operators against brute-force versions on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import lines, near_duplicates, packing, quality, token_files, tokens

WHITE = " \t\n\r\v\f"
COLUMNS = "doc_id long, text string, kept string, n_lines string, sequence_id string, score string"


def made_up_texts(seed=5):
    """(doc_id, text): random words with copies, edited copies, shared lines and odd rows."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 9))) for _ in range(400)]

    def text(n):
        return "".join(chance.choice(words) + chance.choice([" ", " ", " ", ". ", "\n", "  "]) for _ in range(n))

    shared = ["This line is on many pages and is long enough to count", "  SHARED LINE WITH BLANKS AROUND IT, ALSO LONG ENOUGH\t"]
    rows = [text(chance.choice([1, 3, 40, 90, 300])) for _ in range(60)]
    for i in range(25):
        own = rows[i % 7 + 10].split(" ")
        own[chance.randrange(len(own))] = "changed"
        rows.append(" ".join(own))
    rows = [t + ("\n" + chance.choice(shared).swapcase() + "\n" + text(5) if i % 3 == 0 else "") for i, t in enumerate(rows)]
    rows += ["", None, " \n\t", "one", "same same same same " * 30, "tie tie", "tie tie", text(9000), "a\x00b c"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    clash = [(i, t, "x", "x", "x", "x") for i, t in rows]
    return spark.createDataFrame([*clash, (None, "no id " * 30, *"xxxx"), clash[3]], COLUMNS).repartition(3)


def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_lines_stay_in_the_largest_document_only(spark, rows, docs):
    holders = defaultdict(set)
    key = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            key[line] = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))
            holders[key[line]].add(i)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs, 5, 40).collect()}
    dropped = 0
    for i, t in rows:
        own = (t or "").split("\n")
        keep = [x for x in own if len(key[x]) < 40 or len(holders[key[x]]) < 5 or i == max(holders[key[x]])]
        assert (got[i].text or "") == "\n".join(keep)
        assert (got[i].n_lines, got[i].n_dropped) == (len(own), len(own) - len(keep))
        dropped += len(own) - len(keep)
    assert dropped > 10
    assert lines.drop_repeated_lines(empty(spark)).count() == 0


def test_a_line_held_by_most_rows_is_settled_across_tasks(spark):
    many = spark.range(4000).selectExpr("id AS doc_id", "concat('the same long line in every document of this table\n', id) AS text")
    kept = lines.drop_repeated_lines(many.repartition(6)).where("n_dropped = 0").collect()
    assert [r.doc_id for r in kept] == [3999]


def test_bitmaps_round_trip():
    bits = np.array([1, 0, 1, 1, 0, 1, 1, 1, 0], bool)
    packed = zlib.compress(np.packbits(bits).tobytes() + bytes([-len(bits) % 8]))
    assert lines.unpack(packed).tolist() == bits.tolist()


@pytest.mark.parametrize("rounds", [0, 3])  # without rounds, rare shingles alone form the pairs
def test_near_duplicates_find_every_link(spark, rows, docs, rounds):
    sets = {}
    for i, t in rows:
        own = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets[i] = set(zip(own, own[1:])) if len(own) > 1 else {tuple(own)} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs, shingle=2, rounds=rounds).collect()
    got = {r.doc_id: r for r in found if r.doc_id is not None}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert len(found) == len(rows) + 2 and all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert len(set(group.values())) <= len(group) - 15
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def reference_ids(rows):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokens.tokenizer_file())
    return {i: np.array(t.encode(x or "", add_special_tokens=False).ids + [2], "<u4") for i, x in rows}


def test_token_files_round_trip(spark, rows, docs, scratch_dir):
    ids, start = reference_ids(rows), 0
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write_token_files(named, f"{scratch_dir}/tokens", tokens.tokenizer_file(), 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens", most_ids=500).collect()}
    for i in sorted(ids):
        assert (got[i].start, got[i].n_tokens, bytes(got[i].ids)) == (start, len(ids[i]), ids[i].tobytes())
        start += len(ids[i])
    token_files.write_token_files(empty(spark), f"{scratch_dir}/none", tokens.tokenizer_file(), 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packed_pieces_hold_every_token_once(spark, rows, docs):
    ids = reference_ids(rows)
    pieces = packing.document_pieces(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokens.tokenizer_file(), 2, 256)
    got = packing.pack(pieces, packing.Capacity(256, documents=9)).collect()
    whole, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(whole[r.doc_id]) and (r.piece == 0 or r.length == 256)
        whole[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: x.tobytes() for i, x in ids.items()}
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256 and len(own) <= 9
    assert packing.pack(packing.document_pieces(empty(spark), tokens.tokenizer_file(), 2, 256), packing.Capacity(256)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_leaves_little_room(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 1025, 3000))[::-1]
    sequence, _ = packing.best_fit(lengths, packing.Capacity(rule=rule))
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1


def test_quality_counts_and_rules(spark, rows, docs):
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, quality.fit_rules(docs, labels)).collect()}
    for i, t in rows:
        own = [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w]
        windows = Counter(zip(own, own[1:], own[2:]))
        repeats = {j + k for j in range(len(own) - 2) for k in range(3) if windows[tuple(own[j : j + 3])] > 1}
        held = [x for x in (t or "").split("\n") if x.strip(WHITE)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(held) - len(set(held)), len(repeats),
        )
        assert r.base_failed == (len(own) < 50 or 100 * len(repeats) > 50 * len(own))
        assert r.kept == (not r.base_failed and r.score >= 0)
    assert quality.judge(empty(spark), quality.fit_rules(empty(spark), labels)).count() == 0


def test_trees_follow_their_signs():
    from tillroll.llm import boosting

    chance = np.random.default_rng(1)
    x = chance.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * chance.random(2000)) > 0.6).astype(float)
    trees = boosting.fit(x[:1500], y[:1500], np.array([1, 0]))
    assert ((trees.score(x[1500:]) > 0) == y[1500:]).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(trees.score(line)) >= -1e-9).all()
    assert hashlib.sha256(trees.value.tobytes()).digest() == hashlib.sha256(boosting.fit(x[:1500], y[:1500], np.array([1, 0])).value.tobytes()).digest()
