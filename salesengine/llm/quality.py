"""Quality score of a text from how well two zstandard dictionaries compress it.

One dictionary is built from texts labelled good, one from texts labelled bad. A
text that the good dictionary shortens more resembles the good texts. The
difference of the two compressed sizes, per byte of text, is turned into a
probability by a logistic curve fitted on labelled texts that built neither
dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.sources.tables import read_table

# A document is good from this score on.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    piece_bytes: int
    level: int = 3

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / text size; 0 if empty.

        Texts are compressed in pieces of ``piece_bytes``, so that the end of a long
        text is still compared with the dictionaries and not with its own beginning.
        """
        good, bad = (zstandard.ZstdCompressor(
            level=self.level, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for data in (self.good, self.bad))
        for c in (good, bad):
            c.compress(b"")
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            gain = 0
            for start in range(0, len(text), self.piece_bytes):
                piece = text[start:start + self.piece_bytes]
                gain += len(bad.compress(piece)) - len(good.compress(piece))
            out[i] = gain / max(len(text), 1)
        return out

    def probabilities(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.intercept, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one value, by Newton's method.

    Two made-up texts, one of each label at difference 0, keep the fit finite when
    the labels separate perfectly or one is missing.
    """
    x, y = np.append(x, [0.0, 0.0]), np.append(y, [0.0, 1.0])
    scale = float(np.abs(x).max()) or 1.0
    features = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curvature, features.T @ (y - p) - 1e-3 * weights)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_per_label: int = 2000,
                sample_chars: int = 20_000, dictionary_bytes: int = 1_000_000,
                piece_bytes: int = 4_096) -> QualityModel:
    """Fit the dictionaries and the curve on a bounded sample of labelled documents.

    At most ``sample_per_label`` documents of each label are used, chosen by a hash of
    their id among those of at most ``sample_chars`` characters. Half of them fill the
    dictionaries, ``dictionary_bytes`` each; the other half fits the curve, weighted
    back to the share that each label has among all labelled documents. Rows with a
    null id, label or text are not used. Without labels every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    shares = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    texts: dict[int, list[bytes]] = {}
    for label in (0, 1):
        # Twice as many ids as needed, since some may lack a fitting text.
        ids = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(2 * sample_per_label)
        found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                     .where(F.length("text").between(1, sample_chars))
                     .join(F.broadcast(ids), "id")
                     .orderBy(F.xxhash64("id"), "id", "text").limit(sample_per_label).collect())
        texts[label] = [row["text"].encode() for row in found]
    parts = {k: (v[::2], v[1::2]) for k, v in texts.items()}
    dictionaries = {k: b"\n".join(v[0])[-dictionary_bytes:] for k, v in parts.items()}
    model = QualityModel(dictionaries[1], dictionaries[0], 0.0, 0.0, piece_bytes)
    if not all(dictionaries.values()):
        return model
    x = model.differences(parts[0][1] + parts[1][1])
    y = np.repeat([0.0, 1.0], [len(parts[0][1]), len(parts[1][1])])
    slope, intercept = fit_curve(x, y)
    sampled = len(parts[1][1]) / max(len(parts[0][1]), 1)
    intercept += float(np.log((shares[1] / shares[0]) / max(sampled, 1e-9)))
    return QualityModel(model.good, model.bad, slope, intercept, piece_bytes)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is of good quality; null counts as empty."""
    limit_batches()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data = [t.as_py() or b"" for t in texts]
        return pa.array(model.probabilities(model.differences(data)))

    return score(text.cast("binary"))


def fold(id_col: Column, folds: int) -> Column:
    """A fixed fold of a row, from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; the fifth of ids in fold 0 is held out from the fit."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    score = quality_score(fit_quality(docs, labels), F.col("text"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
                .withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)))
