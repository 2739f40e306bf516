import re

from menucast.llm.mixing import MixConfig, mix_sources, source_targets
from rows import ODD_TEXTS


def mixed(spark, rows, config=MixConfig()):
    """Rows of (doc_id, text, source), with columns whose names the operator uses itself."""
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, key int")
    return mix_sources(docs, config).collect()


def targets_by_rounds(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Share out by weight, and share what is above a source's limit again, until none is."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, found, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] >= most * sizes[s]}
        if not full:
            return found | {s: each * weight[s] for s in open_}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return found


def test_targets_stop_at_twice_the_source(spark):
    sizes = {"web": 900, "books": 40, "code": 300, "é": 7, "\U0001f600": 500, "": 0, None: 80, "￮": 60}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    expected = targets_by_rounds(sizes)
    assert {r.source: round(r.target, 6) for r in found.collect()} == {s: round(t, 6) for s, t in expected.items()}
    assert abs(sum(expected.values()) - 1.5 * sum(sizes.values())) < 1e-6


def test_each_source_is_cut_at_its_budget(spark):
    rows = [(i, "w " * (i % 7), ("a", "b", None)[min(i % 9, 2)]) for i in range(2000)]
    found = mixed(spark, rows)
    assert len(found) == len(rows)
    for source in ("a", "b", None):
        mine = [r for r in found if r.source == source]
        assert sum(r["size"] for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5
        assert all(0 <= r.taken <= 2 * r["size"] for r in mine)
        assert sum(r.taken not in (0, r["size"], 2 * r["size"]) for r in mine) <= 1
    assert {r.doc_id: r["size"] for r in found} == {i: len(re.findall(r"\S+", t)) for i, t, _ in rows}


def test_reruns_and_other_partitions_agree(spark):
    rows = [(i, "w " * (i % 11), "ab"[i % 2]) for i in range(500)]
    first = {r.doc_id: r.taken for r in mixed(spark, rows)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    again = {r.doc_id: r.taken for r in mixed(spark, rows[::-1])}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == again
    assert first != {r.doc_id: r.taken for r in mixed(spark, rows, MixConfig(seed=18))}


def test_odd_and_no_rows(spark):
    found = mixed(spark, [(i, t, None if i == 4 else "s") for i, t in ODD_TEXTS])
    assert len(found) == len(ODD_TEXTS)
    assert abs(sum(r.taken for r in found) - 1.5 * sum(r["size"] for r in found)) <= 1
    assert mixed(spark, []) == []
    assert [r.taken for r in mixed(spark, [(1, None, None), (2, "", "x")])] == [0, 0]
