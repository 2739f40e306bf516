"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each, whose
products weigh pairs of terms, so that words harmless alone can count together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import texts
from menucast.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class FmConfig:
    """``max_rows`` bounds the labelled rows that the machine is fitted on."""

    hash_bits: int = 18
    prefixes: tuple[int, ...] = (4, 5, 6)  # stems of inflected words, hashed beside the words
    terms: int = 3000
    least_apart: float = 4.0  # standard errors between a term's shares of toxic and clean texts
    pair_terms: int = 500  # terms chosen for their pairs at most, the most frequent of those that are evenly spread
    factors: int = 4
    max_rows: int = 50_000
    epochs: int = 60
    rate: float = 0.05
    penalty: float = 1e-4
    seed: int = 7


@dataclass
class FmModel:
    """Weights of the chosen hashed terms; ``slot`` maps each hash to its row in them, or to the unused last row."""

    config: FmConfig
    slot: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str) -> float:
        rows = np.unique(self.slot[hashed_terms(text, self.config)])
        rows = rows[rows < len(self.weights)]
        return float(_probability(self.bias, self.weights, self.vectors, rows, np.zeros(len(rows), np.int64), 1)[0])


def hashed_terms(text: str, config: FmConfig) -> np.ndarray:
    """Distinct hashes of a text's lower-cased words and of their stems."""
    words = set(WORD.findall(text.lower()))
    terms = {w.encode() for w in words}
    for n in config.prefixes:
        terms.update(f"{w[:n]}*".encode() for w in words if len(w) > n)
    found = np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms))
    return np.unique(found & np.uint32((1 << config.hash_bits) - 1)).astype(np.int64)


def _probability(bias, weights, vectors, rows, docs, n) -> np.ndarray:
    """The machine's probabilities of ``n`` documents; rows and docs pair up terms and documents.

    The pair terms come from the square of sums less the sum of squares. Both
    sums are divided by the number of terms, so that long texts don't saturate.
    """
    size = np.maximum(np.bincount(docs, minlength=n), 1)
    margin = bias + np.bincount(docs, weights[rows], n)
    for v in vectors.T:
        total, squares = np.bincount(docs, v[rows], n), np.bincount(docs, v[rows] ** 2, n)
        margin = margin + (total ** 2 - squares) / (2 * np.sqrt(size))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit(rows: list[np.ndarray], labels: np.ndarray, n_terms: int, config: FmConfig) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on mini-batches of the logistic loss."""
    rng = np.random.default_rng(config.seed)
    sizes = np.array([len(r) for r in rows])
    params = np.concatenate([np.zeros((n_terms + 1, 1)), rng.normal(0, 0.02, (n_terms + 1, config.factors))], axis=1)
    mean, spread, step = np.zeros_like(params), np.zeros_like(params), 0
    for _ in range(config.epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 512):
            chosen = order[at:at + 512]
            idx, docs = np.concatenate([rows[i] for i in chosen]), np.repeat(np.arange(len(chosen)), sizes[chosen])
            bias, weights, vectors = params[-1, 0], params[:-1, 0], params[:-1, 1:]
            error = (_probability(bias, weights, vectors, idx, docs, len(chosen)) - labels[chosen]) / len(chosen)
            root = np.sqrt(np.maximum(sizes[chosen], 1))
            slope = config.penalty * params
            slope[-1] = 0
            slope[-1, 0] = error.sum()
            slope[:-1, 0] += np.bincount(idx, error[docs], n_terms)
            for f, v in enumerate(vectors.T):
                others = np.bincount(docs, v[idx], len(chosen))[docs] - v[idx]
                slope[:-1, f + 1] += np.bincount(idx, (error / root)[docs] * others, n_terms)
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope ** 2
            params -= config.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return float(params[-1, 0]), params[:-1, 0].copy(), params[:-1, 1:].copy()


def fit_toxicity(labelled: DataFrame, config: FmConfig = FmConfig(), text_col: str = "text",
                 label_col: str = "toxic") -> FmModel:
    """Fit the machine on labelled texts (label 0 or 1; rows without a label are left out).

    The terms that separate the labels best are chosen from their counts, and
    frequent ones, as far as there is room, for the pairs they are part of. More
    than ``max_rows`` labelled rows are refused, as their chosen terms meet in the
    driver; ``label_sample`` bounds them. Without any labelled row every score is
    0.5; with one class only, scores lean to it.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_terms(t, config) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.int64()))], ["label", "terms"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << config.hash_bits), np.int64)
        for batch in batches:
            at = np.repeat(batch.column("label").to_numpy(), pa.compute.list_value_length(batch.column("terms")).to_numpy())
            terms = batch.column("terms").flatten().to_numpy()
            for label in (0, 1):
                total[label] += np.bincount(terms[at == label], minlength=total.shape[1])
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["term", "n0", "n1"])

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("long").alias("label"), F.col(text_col).alias("text"))
    rows = cut_lineage(rows.mapInArrow(hashes, "label long, terms array<long>"), "toxicity")
    sizes = dict(rows.groupBy("label").count().collect())
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    slot = np.full(1 << config.hash_bits, config.terms, np.int64)
    if n0 + n1 > config.max_rows:
        raise ValueError(f"{n0 + n1} labelled rows; take a sample of {config.max_rows} at most")
    if not n0 + n1:
        return FmModel(config, slot, 0.0, np.zeros(config.terms), np.zeros((config.terms, config.factors)))

    # at most one row for each hash, whatever the input's size
    by_term = rows.mapInArrow(counts, "term long, n0 long, n1 long").groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    share0, share1 = (by_term.n0 + 0.5) / (n0 + 1), (by_term.n1 + 0.5) / (n1 + 1)
    apart = (share1 - share0).abs() / np.sqrt(share0 * (1 - share0).clip(1e-9) / (n0 + 1) + share1 * (1 - share1).clip(1e-9) / (n1 + 1))
    # first the terms that tell the labels apart, then the most frequent, whose pairs may do so
    ranked = by_term.assign(apart=apart.where(apart >= config.least_apart, 0), n=by_term.n0 + by_term.n1)
    ranked = ranked.sort_values(["apart", "n", "term"], ascending=[False, False, True])
    best = ranked.term.to_numpy()[:min(config.terms, int((ranked.apart > 0).sum()) + config.pair_terms)]
    slot[best] = np.arange(len(best))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r[r < config.terms] for r in (np.unique(slot[t]) for t in batch.column("terms").to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int64()))], ["label", "terms"])

    sample = rows.mapInArrow(slots, "label long, terms array<long>").toArrow()
    terms = [np.asarray(t, np.int64) for t in sample["terms"].to_numpy()]
    return FmModel(config, slot, *_fit(terms, sample["label"].to_numpy().astype(float), config.terms, config))


def score_toxicity(docs: DataFrame, model: FmModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) of every document; null and empty texts get the model's bias as score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by the config

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(t) for t in texts(batch, "text")], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def label_sample(labels: DataFrame, config: FmConfig = FmConfig()) -> DataFrame:
    """(doc_id, toxic) of at most ``max_rows`` labelled documents that aren't held out, chosen by a hash of their id."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, config: FmConfig = FmConfig()) -> DataFrame:
    """(text, toxic) to learn from, one for each id of ``label_sample``; of an id's several texts, the first in order."""
    sample = F.broadcast(label_sample(labels, config))  # two numbers for each of max_rows documents
    return docs.select("doc_id", "text").join(sample, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def label_toxicity(docs: DataFrame, labels: DataFrame, config: FmConfig = FmConfig()) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then score all: doc_id, held_out, score, predicted."""
    model = fit_toxicity(labelled_texts(docs, labels, config), config)
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
