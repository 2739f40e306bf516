import hashlib
import random

from menucast.llm.prefix_trie import list_rank, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node int, depth int"


def conversations(spark, rows):
    """Made-up chat turns, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


def by_walking(rows, silent=()):
    """The trie by brute force, as {beginning: result columns}."""
    turns = {c: [] for c in silent}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    saved = {p: (len(m) - 1) * len(p[-1][1].split()) if p else 0 for p, m in members.items()}
    parents = {p[:-1] for p in members if p}
    below = lambda p: [q for q in members if q[:len(p)] == p]
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(turns[c]) == len(p))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), sum(len(q) == len(p) + 1 for q in below(p)),
                   sum(q not in parents for q in below(p)), sum(saved[q] for q in below(p)), hashlib.sha256(ends(p).encode()).hexdigest())
                  for p, m in members.items())


def test_equals_a_walk_over_all_beginnings(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi there", "one two  three", "", None])) for c in range(120) for t in range(rng.randint(0, 5))]
    rows += [(200, None, "user", "a"), (200, None, "user", "a"), (200, 1, "a", "b"), (201, 5, "user", "a"), (202, 0, "user", "a b"), (10**12, 0, None, "")]
    silent = [300, 301]
    found = prefix_trie(conversations(spark, rows), spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1])) == by_walking(rows, silent)


def test_a_first_turn_that_most_share_and_a_very_long_conversation(spark):
    rows = [(c, 0, "user", "same words") for c in range(3000)] + [(7000, t, "user", f"turn {t}") for t in range(3000)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(conversations(spark, rows)).collect()}
    assert len(found) == 1 + 1 + 3000
    assert found[0, 1].saved_tokens == 2999 * 2
    assert found[0, 1].ends_sha256 == hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    assert found[0, 0].n_leaves == 2 and found[7000, 1].n_leaves == 1 and found[7000, 3000].n_children == 0


def test_lists_are_ranked_after_any_number_of_cuts(spark):
    ids = random.Random(5).sample(range(10**9), 500)
    links = spark.createDataFrame(list(zip(ids, ids[1:] + [None])), "id long, next long")
    assert {r.id: r.to_end for r in list_rank(links, short=30).collect()} == {i: 499 - k for k, i in enumerate(ids)}


def test_no_conversations(spark):
    assert prefix_trie(conversations(spark, [])).count() == 0
