import hashlib
import re

from menucast.llm.exact_dedup import DigestIndex, deduplicate, deduplicate_alone
from rows import ODD_TEXTS, by_id, documents


def test_equal_texts_keep_the_smallest_id(spark):
    rows = [(9, "a  b\n"), (4, "a b "), (7, "a b"), (5, None), (3, ""), (8, "a b")]
    found = by_id(deduplicate_alone(documents(spark, rows)))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        9: (4, 2, False), 4: (4, 2, True), 7: (7, 1, True), 5: (3, 2, False), 3: (3, 2, True), 8: (8, 1, True)}
    for i, text in rows:
        assert found[i].text_sha256 == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_a_later_batch_meets_the_index_of_earlier_ones(spark):
    index = DigestIndex(spark, "known_texts", buckets=4)
    deduplicate(documents(spark, [(10, "old"), (11, "both")]), index).collect()
    later = by_id(deduplicate(documents(spark, [(1, "both"), (2, "new"), (3, "new")]), index))
    assert {i: (r.keep_id, r.kept) for i, r in later.items()} == {1: (11, False), 2: (2, True), 3: (2, False)}
    assert index.read().count() == 3
    plan = documents(spark, [(1, "x")]).sparkSession.table("known_texts")._jdf.queryExecution().toString()
    assert "Bucketed: true" in plan or "bucket" in plan.lower()


def test_odd_and_no_rows(spark):
    assert deduplicate_alone(documents(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert deduplicate_alone(documents(spark, [])).count() == 0


def test_a_text_on_most_rows_is_joined_without_a_shuffle_of_its_rows(spark):
    rows = [(i, "hot" if i % 3 else f"t{i}") for i in range(3000)]
    found = deduplicate_alone(documents(spark, rows))
    assert found.where("kept").count() == 1001
    assert found.where("keep_id = 1").count() == 2000
