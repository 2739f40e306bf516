import hashlib

from menucast.llm.merkle import audit, build_log, height, leaf_digest, log_place


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def path(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """Digests before and after the node, level by level."""
    steps = []
    for nodes in tree[:-1]:
        run = nodes[at - at % 8:at - at % 8 + 8]
        steps.append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        at //= 8
    return steps


def by_levels(rows):
    """The whole audit by brute force: rows of (doc_id, lang, digest, received)."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or "")):
        groups.setdefault(r[1], []).append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in groups[g]]) for g in langs}
    top = levels([trees[g][-1][0] for g in langs])
    found = []
    for k, g in enumerate(langs):
        for i, (doc_id, _, digest, received) in enumerate(groups[g]):
            steps, folded = path(trees[g], i) + path(top, k), received or ""
            for before, after in steps:
                folded = h(before, folded, after)
            found.append((doc_id, digest, trees[g][-1][0], top[-1][0], h(*(d for s in steps for d in s)), folded, folded == top[-1][0]))
    return sorted(found, key=str)


def leaves(spark, rows):
    """With columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, digest string, received string, index int, tree string")


def test_equals_a_tree_built_level_by_level(spark):
    sizes = {"de": 1, "en": 1100, None: 9, "fr": 512, "é": 513, "": 65, "zz": 8}
    rows = [(i, g, h(f"{g}{i}"), h(f"{g}{i}" + "x" * (i % 3 == 0))) for g, n in sizes.items() for i in range(n)]
    rows += [(4, "en", h("again"), h("again")), (None, "en", h("no id"), None)]
    assert sorted(map(tuple, audit(leaves(spark, rows)).collect()), key=str) == by_levels(rows)


def test_many_groups(spark):
    rows = [(i, f"g{i % 700}", h(str(i)), h(str(i))) for i in range(1400)]
    found = audit(leaves(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == by_levels(rows)
    assert all(r.verified for r in found)


def test_places_in_the_log_follow_from_sizes():
    for n in (1, 2, 8, 9, 64, 65, 100, 511, 512):
        for run in (0, 3):
            top = height(run, n)
            log = build_log([h(str(i)) for i in range(n)], top)
            nodes = [h(str(i)) for i in range(n)]
            for level in range(top + 1):
                for i, digest in enumerate(nodes):
                    at = 64 * log_place(level, i, n)
                    assert log[at:at + 64] == digest
                nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]


def test_leaf_digests_tell_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (None, "", None), (2, "é", "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r[0] for r in docs.select(leaf_digest("doc_id", "lang", "text")).collect()] == [h(*map(text, r)) for r in rows]


def test_one_row_and_none(spark):
    assert [tuple(r) for r in audit(leaves(spark, [(1, None, "a", "a")])).collect()] == [(1, "a", "a", "a", h(), "a", True)]
    assert audit(leaves(spark, [])).count() == 0
