import os
from math import exp, log

import numpy as np
import pytest

from menucast.llm.piece_sampling import Pieces, decode_segmentations, sample_segmentations, sample_slice
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces(model):
    return Pieces(model)


def all_segmentations(pieces, text):
    """Every segmentation of a short text with its probability, by trying all cuts."""
    weight = {t: w for t, w in _weights(pieces).items()}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                for tail, p in cuts(rest[n:]):
                    yield (rest[:n], *tail), weight[rest[:n]] * p
    found = dict(cuts(text))
    total = sum(found.values())
    return {s: p / total for s, p in found.items()}


def _weights(pieces):
    whole = pieces.ids >= 0
    return {pieces.text[i].decode(): w for i, w in zip(pieces.ids[whole].tolist(), pieces.weights[whole].tolist())}


def test_samples_follow_the_lattice_without_replacement(pieces):
    want = all_segmentations(pieces, " the")
    n = 4000
    rows = sample_slice(pieces, [str(i) for i in range(n)], ["the"] * n, 2, 0)
    name = lambda ids: tuple(pieces.text[i].decode() for i in ids)
    first, pairs = {}, {}
    for a, b in rows:
        a, b = (name(a[0]), a[1]), (name(b[0]), b[1])
        assert a[0] != b[0]
        assert abs(a[1] - log(want[a[0]])) < 1e-6 and abs(b[1] - log(want[b[0]])) < 1e-6
        first[a[0]] = first.get(a[0], 0) + 1
        pairs[a[0], b[0]] = pairs.get((a[0], b[0]), 0) + 1
    for s, p in want.items():
        assert abs(first.get(s, 0) / n - p) < 0.035
        for t, q in want.items():
            if s != t:
                assert abs(pairs.get((s, t), 0) / n - p * q / (1 - p)) < 0.035


def test_inclusion_scores_estimate_totals_without_bias(pieces):
    """Each sample over its inclusion probability stands for all segmentations, so the weights average to 1."""
    n = 4000
    rows = sample_slice(pieces, [str(i) for i in range(n)], ["then"] * n, 3, 1)
    sums = [sum(exp(log_p - inclusion) for _, log_p, inclusion in r) for r in rows]
    assert abs(np.mean(sums) - 1) < 0.05


def test_samples_of_short_texts_end_with_the_last_segmentation(pieces):
    rows = sample_slice(pieces, ["1"], ["on"], 50, 0)[0]
    assert len(rows) == len(all_segmentations(pieces, " on")) and all(r[2] == 0 for r in rows)


def test_long_texts_without_spaces(pieces):
    for text, n in (("ab" * 3000, 2), ("fox" * 2000, 2), ("฀" * 2000, 1)):
        rows = sample_slice(pieces, ["1"], [text], 2, 0)[0]
        assert len({tuple(ids.tolist()) for ids, *_ in rows}) == n
        assert all(pieces.decode(ids.tolist()) == text and np.isfinite(log_p) for ids, log_p, _ in rows)


def test_rows_do_not_depend_on_each_other(spark, model):
    rows = ODD_TEXTS + [(i, " ".join(words(200, i))) for i in range(30, 60)]
    keyed = lambda df: sorted((str(r.doc_id), [s.ids for s in r.samples], r.round_trip) for r in df.collect())
    one = keyed(sample_segmentations(documents(spark, rows).coalesce(1), model))
    assert one == keyed(sample_segmentations(documents(spark, rows[::-1]).repartition(7), model))
    assert all(same for *_, same in one)
    assert one != keyed(sample_segmentations(documents(spark, rows), model, seed=1))
    assert sample_segmentations(documents(spark, []), model).count() == 0


def test_tables_of_segmentations_decode_to_their_texts(spark, model):
    rows = ODD_TEXTS + [(i, " ".join(words(300, i)) + " é🙂\t\n") for i in range(30, 60)]
    samples = sample_segmentations(documents(spark, rows), model, k=3).select("doc_id", F.explode("samples.ids").alias("ids"))
    texts = {}
    for i, t in rows:
        texts.setdefault(i, set()).add(t or "")
    found = {}
    for r in decode_segmentations(samples, model).collect():
        found.setdefault(r.doc_id, set()).add(r.text)
    assert found == texts


def test_ids_without_a_text(spark, model, pieces):
    the = pieces.text.index(b" the")
    rows = [(1, None), (2, []), (3, [the, -1, None, 10**9, the]), (None, [the])]
    found = decode_segmentations(spark.createDataFrame(rows, "doc_id long, ids array<int>"), model).collect()
    assert {r.doc_id: r.text for r in found} == {1: "", 2: "", 3: "the the", None: "the"}
