"""Document quality by the votes of similar labelled documents.

A document is described by how often it uses each (hashed) word and by patterns
such as repeated words, symbols in place of sentences and capitals. A singular
value decomposition of labelled documents reduces this to latent-semantic
vectors, which go to every task. Each document is compared with all of them, and
the most similar ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.llm.tokens import bounded_slices
from noiselab.llm.words import split_words, text_bytes, window_hashes, whole_windows

SAMPLE_DOCS = 4096
TERMS = 1024
DIMENSIONS = 24
NEIGHBOURS = 15
PATTERN_WEIGHT = 0.3


def describe(texts: pa.Array) -> np.ndarray:
    """Per text, the shares of words that fit each pattern, then the counts of hashed words."""
    words = split_words(texts, fold_case=True)
    counts, n = np.diff(words.first), len(texts)
    doc = np.repeat(np.arange(n), counts)
    raw, offsets = text_bytes(texts)
    heads, tails, sizes = raw[words.starts], raw[words.ends - 1], words.ends - words.starts

    def share(hits: np.ndarray) -> np.ndarray:
        return np.bincount(doc[:len(hits)], hits, n) / np.maximum(counts, 1)

    def repeated(length: int) -> np.ndarray:
        grams = window_hashes(words.hashes, length)
        inside = whole_windows(words.first, length, len(grams))
        keys = np.sort((doc[:len(grams)][inside].astype(np.uint64) << np.uint64(40)) | (grams[inside] >> np.uint64(24)))
        again = np.flatnonzero(keys[1:] == keys[:-1])
        return np.bincount((keys[again] >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(counts, 1)

    def letter(b):
        return ((b | 32) >= 97) & ((b | 32) <= 122) | (b >= 128)

    digit = (heads >= 48) & (heads <= 57)
    patterns = [
        share(np.append(False, words.hashes[1:] == words.hashes[:-1])[:len(doc)]), repeated(1), repeated(3),
        share(~letter(heads) & ~digit), share(~letter(tails) & ~digit & (sizes > 1)), share(tails == ord(".")),
        share((heads >= 65) & (heads <= 90)), share(digit), share(sizes) / 20, np.log1p(counts) / 10,
        np.bincount(np.repeat(np.arange(n), np.diff(offsets)), raw == 10, n) / np.maximum(counts, 1)]
    terms = np.bincount(doc * TERMS + (words.hashes % np.uint64(TERMS)).astype(np.int64), minlength=n * TERMS)
    return np.hstack([np.stack(patterns, 1), terms.reshape(n, TERMS)]).astype(np.float32)


class Voters(NamedTuple):
    """Labelled documents as unit vectors, and what turns a description into such a vector."""

    centre: np.ndarray
    scale: np.ndarray
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weigh(self, described: np.ndarray) -> np.ndarray:
        k = len(self.centre)
        patterns = np.clip((described[:, :k] - self.centre) / self.scale, -5, 5) * PATTERN_WEIGHT
        terms = np.log1p(described[:, k:]) * self.idf
        terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
        return np.hstack([patterns, terms])

    def project(self, described: np.ndarray) -> np.ndarray:
        latent = self.weigh(described) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, described: np.ndarray) -> np.ndarray:
        """Share of label 1 among the most similar labelled documents, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(described), 0.5)
        similarity = self.project(described) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similarity, nearest, 1), 1e-6).astype(float)
        return np.clip((weights * self.labels[nearest]).sum(1) / weights.sum(1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> Voters:
    """Learn from ``docs`` (``doc_id``, ``text``) with a ``label`` of 0 or 1 in ``labels``.

    Uses at most ``sample`` labelled documents, chosen by a hash of their ids.
    Null labels and ids are left out; a repeated id counts with its largest label.
    """
    chosen = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", _described(F.col("text")).alias("described"))
    found = rows.orderBy("doc_id").toPandas()
    if found.empty:
        return Voters(*[np.zeros((0, 0), np.float32)] * 5, np.zeros(0))
    described = np.stack([np.frombuffer(d, np.float32) for d in found["described"]])
    patterns = described[:, :-TERMS]
    seen = (described[:, -TERMS:] > 0).sum(0)
    voters = Voters(patterns.mean(0), patterns.std(0) + 1e-6, np.log((1 + len(found)) / (1 + seen)).astype(np.float32) + 0.1,
                    np.zeros(0), np.zeros(0), found["label"].to_numpy(float))
    axes = np.linalg.svd(voters.weigh(described), full_matrices=False)[2][:DIMENSIONS].T
    voters = voters._replace(axes=axes.astype(np.float32))
    return voters._replace(vectors=voters.project(described))


def _described(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row.tobytes() for part in _parts(texts) for row in describe(part)], pa.binary())

    return run(text)


def _parts(texts: pa.Array):
    return (b.column("text") for b in bounded_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", 1 << 21))


def score(text: Column, voters: Voters) -> Column:
    """Quality from 0 to 1 of whole texts: how far the most similar labelled documents have label 1.

    Null counts as empty; an empty text is scored like any other. Without any
    labelled document every score is 0.5.
    """
    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [voters.vote(describe(part)) for part in _parts(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]).astype(float), pa.float64())

    return run(text)
