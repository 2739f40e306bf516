import random

from menucast.llm.toxicity import FmConfig, fit_toxicity, label_toxicity, score_toxicity
from rows import ODD_TEXTS, by_id, documents, words


def test_learns_pairs_of_terms(spark):
    """Made-up texts: "crane" and "tulip" are each harmless, only both together are labelled."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(1500):
        marks = [w for w in ("crane", "tulip") if rng.random() < 0.5]
        text = rng.sample(words(60, 0), 12) + marks
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(len(marks) == 2)))
    docs, known = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = by_id(label_toxicity(docs, known))
    held = [i for i, r in found.items() if r.held_out]
    assert 200 < len(held) < 400
    assert sum(found[i].predicted == dict(labels)[i] for i in held) > 0.95 * len(held)


def test_learns_pairs_of_evenly_spread_terms(spark):
    """Made-up texts: either of "crane" and "tulip" is labelled, both or neither are not."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(2000):
        marks = [w for w in ("crane", "tulip") if rng.random() < 0.5]
        text = rng.sample(words(60, 0), 12) + marks
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(len(marks) == 1)))
    found = by_id(label_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")))
    held = [i for i, r in found.items() if r.held_out]
    assert sum(found[i].predicted == dict(labels)[i] for i in held) > 0.9 * len(held)


def test_repeated_documents_do_not_outgrow_a_full_sample(spark):
    rows = [(i, f"{'bad' if i % 2 else 'good'} text {i}") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    found = label_toxicity(documents(spark, [*rows, *rows, (7, "another text")]), labels, FmConfig(max_rows=100)).collect()
    assert len(found) == 601 and all(r.predicted == r.doc_id % 2 for r in found if r.doc_id != 7)


def test_held_out_labels_are_not_learned(spark):
    docs = documents(spark, [(i, f"{'bad' if i % 2 else 'good'} text {i}") for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    first = by_id(label_toxicity(docs, labels))
    turned = spark.createDataFrame([(i, 1 - i % 2 if first[i].held_out else i % 2) for i in range(400)], "doc_id long, toxic int")
    second = by_id(label_toxicity(docs, turned))
    assert all(abs(first[i].score - second[i].score) < 1e-9 for i in first)


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in label_toxicity(documents(spark, ODD_TEXTS), none).collect()} == {0.5}
    one_class = fit_toxicity(spark.createDataFrame([("a", 0), ("b", 0), (None, 0), ("c", None)], "text string, toxic int"))
    assert all(r.predicted == 0 for r in score_toxicity(documents(spark, ODD_TEXTS), one_class).collect())
    assert label_toxicity(documents(spark, []), none).count() == 0
