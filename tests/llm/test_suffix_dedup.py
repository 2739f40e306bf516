import random

from menucast.llm.suffix_dedup import MIN_WORDS, repeated_passages
from rows import ODD_TEXTS, documents, words


def slow_cover(texts):
    """Words of each document that lie in a run of MIN_WORDS that another document has as well."""
    runs = {}
    for i, t in texts.items():
        for k in range(len(t) - MIN_WORDS + 1):
            runs.setdefault(tuple(t[k:k + MIN_WORDS]), set()).add(i)
    return {i: {k + d for k in range(len(t) - MIN_WORDS + 1) if runs[tuple(t[k:k + MIN_WORDS])] - {i} for d in range(MIN_WORDS)}
            for i, t in texts.items()}


def test_passages_match_a_search_of_all_runs(spark):
    rng = random.Random(1)
    passages = [words(n, 50 + n) for n in (50, 51, 52, 70, 120, 300)]
    texts = {}
    for i in range(60):
        text = words(rng.randint(0, 80), 1000 + i)
        for p in rng.sample(passages, rng.randint(0, 2)):
            text = text + p + words(rng.randint(0, 40), rng.random())
        texts[i] = text
    found = repeated_passages(documents(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()
    cover = {i: set() for i in texts}
    for r in found:
        cover[r.doc_id] |= set(range(r.first_word, r.end_word))
        assert r.other_doc_id != r.doc_id
    assert cover == slow_cover(texts)


def test_a_passage_on_most_documents(spark):
    passage = words(60, 2)
    docs = documents(spark, [(i, " ".join(words(20, 1000 + i) + passage + words(20, 10_000 + i))) for i in range(2500)])
    found = repeated_passages(docs)
    # a few neighbours share a word more by chance
    assert found.where("first_word between 18 and 20 and end_word between 80 and 82").count() == 2500


def test_repeats_inside_one_document_and_odd_rows(spark):
    one = " ".join(words(60, 3))
    assert repeated_passages(documents(spark, [*ODD_TEXTS, (20, f"{one} x {one}")])).count() == 0
    assert repeated_passages(documents(spark, [])).count() == 0


def test_a_passage_that_one_document_repeats_often(spark):
    """Made-up texts: one word over and over, and a passage 1,500 times in one document and once in others."""
    passage = " ".join(words(60, 4))
    docs = documents(spark, [(1, "same " * 30_000), (2, "same " * 30_000), (3, f"{passage} " * 1500), *((i, f"{i} {passage}") for i in range(4, 12))])
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == {
        (1, 0, 30_000), (2, 0, 30_000), (3, 0, 90_000), *((i, 1, 61) for i in range(4, 12))}


def test_two_documents_share_more_than_a_common_notice(spark):
    notice = words(40, 5)
    texts = {i: words(20, 1000 + i) + notice + words(20, 10_000 + i) for i in range(1500)}
    pairs = [(2 * k, 1499 - 2 * k) for k in range(20)]
    for k, (a, b) in enumerate(pairs):
        texts[a][9:20] = texts[b][9:20] = words(11, 20_000 + k)
    found = repeated_passages(documents(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()
    assert {r.doc_id for r in found if r.first_word <= 9 and r.end_word >= 60} >= {i for pair in pairs for i in pair}


def test_one_document_is_the_first_to_hold_a_passage(spark):
    for size in (51, 60, 200):
        passage = words(size, 6)
        docs = documents(spark, [(i, " ".join(words(20, 1000 + i) + passage + words(20, 10_000 + i))) for i in range(1500)])
        found = repeated_passages(docs).where(f"first_word <= 20 and end_word >= {20 + size}")
        assert [r.doc_id for r in found.where("is_first").collect()] == [0]
        assert found.where("not is_first and other_doc_id = 0 and other_first_word <= 20").count() == 1499
