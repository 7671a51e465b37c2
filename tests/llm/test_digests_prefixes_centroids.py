"""Exact duplicates, prefix trees and centroids against brute-force versions on small made-up tables."""

import hashlib
import random
import re
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import centroids, conversation_prefixes, exact_duplicates


def plain(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


@pytest.fixture
def index(spark, scratch_dir):
    """A new digest index, under a name of its own."""
    name = "digests_" + uuid.uuid4().hex
    exact_duplicates.open_index(spark, name, f"{scratch_dir}/digests", 4)
    return name


def made_up_documents():
    """(doc_id, text, kept): copies that differ in white space or not at all, blank, null and very long texts."""
    chance = random.Random(3)
    texts = ["a b", "a  b", "a\n\tb ", "A b", "", None, " ", " ", "x\x00y", "long word " * 200_000, "long  word " * 200_000]
    rows = [(i, chance.choice(texts), "x") for i in range(150)]
    chance.shuffle(rows)
    return rows


def test_equal_texts_keep_their_smallest_document(spark, index):
    rows = made_up_documents()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[plain(text)].append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: r for r in exact_duplicates.deduplicate(docs, index).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        own = groups[plain(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(own), len(own), i == min(own))
        assert got[i].digest == hashlib.sha256(plain(text).encode()).digest()
    assert spark.table(index).count() == len(groups)


def test_the_index_outlasts_its_session_and_later_deliveries(spark, index, scratch_dir):
    def add(*rows):
        docs = spark.createDataFrame(list(rows), "doc_id long, text string")
        return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.deduplicate(docs, index).collect()}

    assert add((5, "one"), (6, "two")) == {(5, 5, 1, True), (6, 6, 1, True)}
    spark.sql(f"DROP TABLE {index}")
    exact_duplicates.open_index(spark, index, f"{scratch_dir}/digests", 4)
    # What came first stays, also before smaller ids; the same delivery again changes nothing.
    later = [(1, "one"), (7, "three"), (8, "three")]
    for _ in range(2):
        assert add(*later) == {(1, 5, 1, False), (7, 7, 2, True), (8, 7, 2, False)}
    assert spark.table(index).count() == 3
    assert add((None, "four"), (None, "one")) == {(None, None, 1, True), (None, 5, 1, False)}
    assert add() == set()


def test_the_index_is_not_shuffled_to_find_new_texts(spark, index):
    digests = spark.range(1000).selectExpr("id AS doc_id", "unhex(sha2(string(id), 256)) AS digest").repartition(4, "digest")
    plan = digests.hint("merge").join(spark.table(index), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan.split("== Physical Plan ==")[1]
    assert "SortMergeJoin" in physical and physical.count("Exchange") == 1


def test_a_text_held_by_most_rows(spark, index):
    docs = spark.range(30_000).selectExpr("id + 1 AS doc_id", "if(id % 3 = 0, string(id), 'the same') AS text")
    found = exact_duplicates.deduplicate(docs.repartition(6), index)
    assert found.where("NOT kept").count() == 19_999
    assert found.where("keep_id = 2 AND group_size = 20000").count() == 20_000


def words_of(text):
    return len(re.findall(r"[^\x20\x09-\x0d]+", text))


def brute_force_tree(rows, group=20):
    """Every node with its full list of members, from rebuilt conversations."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    members = defaultdict(set)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = own.get(c - c % group, [])[:h] + own[c][h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].add((c, d == len(rebuilt)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = set()
    for node, own_members in members.items():
        tree = list(below(node))
        ends = ",".join(map(str, sorted(c for c, last in own_members if last)))
        out.add(
            (
                min(own_members)[0],
                len(node),
                min(members[node[:-1]])[0] if node else None,
                len(own_members),
                len(children[node]),
                sum(not children[x] for x in tree),
                sum((len(members[x]) - 1) * words_of(x[-1][1]) for x in tree if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


def made_up_turns(seed):
    """Short chats (made up for the test) with few different turns, gaps, nulls and one very common conversation."""
    chance = random.Random(seed)
    texts = ["hello there", "yes", "no  thanks\n", "", None, "tell me more about it", "café ü"]
    rows = []
    for conv in chance.sample(range(400), 160):
        if conv % 20 == 0 and chance.random() < 0.3:
            continue
        turns = ["user", "hi"] * 2 if conv % 3 == 0 else None
        for turn in range(chance.randint(1, 7)):
            role = chance.choice(["user", "assistant", None])
            text = chance.choice(texts)
            if turns:
                role, text = "user", f"turn {turn}"
            rows.append((conv, None if turn == 0 else turn * 3, role, text))
    rows += [(None, 1, "user", "no conversation"), (70_001, 1, "user", "hello there"), (200_000, 1, "user", "hello there")]
    rows += [(500, i, "user", f"word {i}") for i in range(300)]
    chance.shuffle(rows)
    return rows


TURNS = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_tree_matches_rebuilt_conversations(spark, seed):
    rows = made_up_turns(seed)
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], TURNS + ", words string, depth int").repartition(4)
    got = conversation_prefixes.prefix_tree(turns).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force_tree(rows)


def test_prefix_tree_of_few_rows(spark):
    assert conversation_prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
    # Conversation 22 takes its first turns from a missing base and has none of its own behind them.
    assert zlib.crc32(b"22") % 4 > 0
    (root,) = conversation_prefixes.prefix_tree(spark.createDataFrame([(22, 1, "user", "a b")], TURNS)).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.saved_tokens) == (22, 0, 1, 1, 0)


def test_prefixes_carry_on_over_batches(spark):
    turns = spark.range(500).selectExpr("id % 3 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    refs = conversation_prefixes.turn_references(turns)
    whole = {tuple(r) for r in conversation_prefixes.prefixes(refs).collect()}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert {tuple(r) for r in conversation_prefixes.prefixes(refs).collect()} == whole
    finally:
        spark.conf.set(size, before)


def brute_force_clusters(rows, k, rounds):
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if usable(v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[0]].append(v)
        for c, own in groups.items():
            centres[c] = [sum(x) // len(own) for x in zip(*own)]
    return {(i, *nearest(v)) for i, v in kept}, centres


def usable(v):
    return v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) and abs(x) < 2**20 for x in v)


def test_centroids_match_brute_force(spark):
    chance = np.random.default_rng(4)
    rows = [(i, (chance.normal(size=64) * chance.choice([0.01, 1])).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(200)]
    rows += [(600, [0.5] * 63), (601, None), (602, []), (603, [None, *[0.5] * 63]), (604, [float("nan")] * 64)]
    rows += [(605, [float("inf")] * 64), (606, [3e38] * 64), (607, [-1000.0] * 64), (608, [1 / 64] * 65)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    got, centres = centroids.cluster(df.repartition(5))
    got = got.collect()
    expected, expected_centres = brute_force_clusters(rows, 16, 3)
    assert {(r.vec_id, r.cluster, r.distance) for r in got} == expected
    assert len(got) == len(expected) and centres.tolist() == expected_centres
    assert {r.inertia for r in got} == {sum(e[2] for e in expected)}
    for r in got:
        assert r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few, centres = centroids.cluster(spark.createDataFrame([(None, [0.1] * 64), (2, [0.1] * 64), (2, [0.3] * 64)], schema))
    assert len(centres) == 3 and few.count() == 3 and few.where("distance = 0").count() == 3
    none, centres = centroids.cluster(spark.createDataFrame([], schema))
    assert none.columns == few.columns and none.dtypes == few.dtypes and none.count() == len(centres) == 0
