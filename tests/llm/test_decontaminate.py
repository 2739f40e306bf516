import random

import numpy as np

from menucast.llm.decontaminate import COSTS, align, find_contamination
from rows import ODD_TEXTS, documents, words


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_exact_edited_and_partial_copies(spark):
    item = words(40, 1)
    rng = random.Random(2)
    edited = list(item)
    for k in range(3, 40, 7):  # a seventh of the words replaced, at even distances
        edited[k] = "other"
    added = [w for k, x in enumerate(item) for w in ([x, "extra"] if k % 9 == 0 else [x])]
    around = lambda part: " ".join(words(300, rng.random()) + part + words(300, rng.random()))
    docs = documents(spark, [(1, around(item).upper()), (2, around(edited)), (3, around(added)), (4, around(item[:25])),
                             (5, around(item[:9])), (6, around(sorted(item))), (7, around([]))])
    found = {r.doc_id: r for r in find_contamination(docs, items(spark, [" ".join(item), " ".join(words(30, 9))])).collect()}
    assert set(found) == {1, 2, 3, 4} and {r.item_id for r in found.values()} == {0}
    assert (found[1].identity, found[1].coverage, found[1].first_word, found[1].end_word) == (1, 1, 300, 340)
    assert found[2].coverage == 34 / 40 and found[2].identity == 34 / 40
    assert found[4].coverage == 25 / 40


def test_a_half_copied_item_is_found_whatever_follows_it(spark):
    item = words(40, 5)
    loose = [w if k % 2 else "other" for k, w in enumerate(item[20:])]
    docs = documents(spark, [(k, " ".join(words(50, 60) + before + item[:20] + after + words(50, 61))) for k, (before, after) in enumerate(
        [([], []), ([], loose), (loose, loose), (item[:3], item[30:])])])
    found = {r.doc_id: r for r in find_contamination(docs, items(spark, [" ".join(item)])).collect()}
    assert set(found) == {0, 1, 2, 3} and all(r.coverage >= 0.5 and r.identity >= 0.8 for r in found.values())


def test_agrees_with_an_alignment_of_all_pairs(spark):
    """Made-up passages: copies of random parts with random edits."""
    rng, pool = random.Random(6), words(400, 7)
    texts = [rng.sample(pool, rng.randint(12, 30)) for _ in range(12)]
    docs = []
    for i in range(150):
        part = list(rng.choice(texts))[rng.randint(0, 9):]
        for _ in range(rng.randint(0, 6)):
            part[rng.randrange(len(part))] = rng.choice(["other", part[0]])
        docs.append(rng.sample(words(400, 8), 20) + part + rng.sample(words(400, 8), 20))
    number = {w: i for i, w in enumerate(sorted({w for t in texts + docs for w in t}))}
    coded = lambda t: np.array([number[w] for w in t])
    expected = set()
    for i, doc in enumerate(docs):
        for k, item in enumerate(texts):
            tries = [align(coded(item), coded(doc), *costs)[:2] for costs in COSTS]
            if any(same >= 0.8 * columns and same >= max(0.5 * len(item), 8) for same, columns in tries):
                expected.add((i, k))
    found = find_contamination(documents(spark, [(i, " ".join(t)) for i, t in enumerate(docs)]), items(spark, [" ".join(t) for t in texts]))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 50


def test_a_copy_on_most_documents_is_still_found(spark):
    item = " ".join(words(30, 3))
    docs = documents(spark, [(i, " ".join(words(20, 1000 + i)) + (" " + item if i % 3 else "")) for i in range(300)])
    assert find_contamination(docs, items(spark, [item])).count() == 200


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 16))
        match, error = COSTS[rng.integers(0, 2)]
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                best[i, j] = max(0, best[i - 1, j - 1] + (match if a[i - 1] == b[j - 1] else error), best[i - 1, j] + error, best[i, j - 1] + error)
        same, columns, first, end = align(a, b, match, error)
        assert match * same + error * (columns - same) == best.max() and 0 <= first <= end <= len(b)


def test_odd_and_no_rows(spark):
    odd = documents(spark, ODD_TEXTS)
    assert find_contamination(odd, items(spark, [None, "", "one", "x y"])).count() == 0
    assert find_contamination(odd, items(spark, [])).count() == 0
    assert find_contamination(documents(spark, []), items(spark, ["a b c d"])).count() == 0


def test_short_items_match_as_a_whole_only(spark):
    """Made-up questions."""
    docs = documents(spark, [(1, "Tell me what is the best way to the river"), (2, "He asked: what is the capital of France? Nobody knew."),
                             (3, "which of the following is a good start"), (4, "so which of the following rivers flows north through two old towns then")])
    found = find_contamination(docs, items(spark, ["What is the capital of France?", "Which of the following rivers flows north through two old towns?"]))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 0), (4, 1)}
