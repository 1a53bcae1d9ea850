"""Quality scores of documents by a vote of their nearest labelled neighbours in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.llm.encode import slices

BUCKETS = 2048  # hashed pairs of neighbouring bytes
TERMS = BUCKETS + 2  # and words that repeat the one before, and words seen earlier in the text
# Labelled documents that are kept as neighbours; more would cost time for every document scored.
MAX_LABELLED = 4000
DIMENSIONS = 64
NEIGHBOURS = 25


def terms(texts: Sequence[str | None]):
    """Square roots of the relative frequencies of a text's terms, one row per text; null counts as empty."""
    import numpy as np

    out = np.zeros((len(texts), TERMS), "f4")
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), "u1").astype("u4")
        if len(data) > 1:
            pairs = (data[:-1] << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(21)
            row[:BUCKETS] = np.sqrt(np.bincount(pairs, minlength=BUCKETS) / len(pairs))
            if words := text.split():
                row[BUCKETS] = (sum(a == b for a, b in zip(words, words[1:])) / len(words))**0.5
                row[BUCKETS + 1] = (1 - len(set(words)) / len(words))**0.5
    return out


@dataclass
class Neighbours:
    """Labelled documents in the latent space, and how to place others there. All sizes are bounded."""

    mean: object
    basis: object
    vectors: object
    labels: object

    def place(self, texts: Sequence[str | None]):
        import numpy as np

        found = terms(texts)
        v = (found - self.mean) @ self.basis
        v[~found.any(1)] = 0
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def score(self, texts: Sequence[str | None]):
        """Share of label 1 among the nearest neighbours, weighted by cosine; a text without terms gets the share of all."""
        import numpy as np

        if not len(self.labels):
            return np.full(len(texts), 0.5)
        close = np.maximum(self.place(texts) @ self.vectors.T, 0)  # exact cosines of one block of documents
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(close, near, 1).astype("f8")**4
        total = weight.sum(1)
        share = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-12, share, self.labels.mean()).clip(0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Neighbours:
    """Learn the latent space from at most ``max_labelled`` labelled documents and keep them as neighbours.

    Labels are those with doc_id and quality both set; where there are more, those with the smallest hashes of
    their doc_id are taken. Without labels every score is 0.5.
    """
    import numpy as np

    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))

    def features(batches):
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch):
                rows = terms(part.column("text").to_pylist())
                yield pa.record_batch([part.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                      ["quality", "terms"])

    def fit(rows):
        import pyarrow as pa

        x = np.stack([np.frombuffer(value.as_buffer(), "f4") for value in rows["terms"]])
        mean = x.mean(0)
        x -= mean
        basis = np.linalg.eigh(x.T @ x)[1][:, -DIMENSIONS:].copy()  # the right singular vectors, largest last
        v = x @ basis
        v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
        return pa.table({"mean": [mean.tobytes()], "basis": [basis.tobytes()], "vectors": [v.tobytes()],
                         "labels": [rows["quality"].to_numpy().tobytes()]})

    # One task learns from the bounded sample, so that only the finished model passes through the driver.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = (texts.join(chosen, "doc_id").select("quality", "text").limit(2 * max_labelled)
             .mapInArrow(features, "quality double, terms binary")
             .groupBy().applyInArrow(fit, "mean binary, basis binary, vectors binary, labels binary").first())
    if not found:
        return Neighbours(np.zeros(TERMS, "f4"), np.zeros((TERMS, 1), "f4"), np.zeros((0, 1), "f4"), np.zeros(0))
    return Neighbours(np.frombuffer(found.mean, "f4"), np.frombuffer(found.basis, "f4").reshape(TERMS, -1),
                      np.frombuffer(found.vectors, "f4").reshape(-1, DIMENSIONS), np.frombuffer(found.labels, "f8"))


def score_quality(docs: DataFrame, model: Neighbours, into: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a score from 0 to 1 in column ``into``, which is replaced if there; needs text."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of labelled documents kept
    docs = docs.drop(into)
    at = docs.columns.index("text")

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch, 512):
                yield part.append_column(into, pa.array(shared.value.score(part.column(at).to_pylist()), pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))
