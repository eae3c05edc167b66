"""Text quality classifier: a linear support vector machine on naive Bayes features.

Features say which short byte sequences occur in a text.  Each is scaled by
the logarithm of how much more often it occurs in good than in bad texts, and
a hinge-loss model is fitted to the scaled features by dual coordinate descent.
"""

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .support import broadcast_if_small, texts

FEATURES = 1 << 16
# At most so many labelled texts fit the linear model; the log-count ratios use all.
FIT_ROWS = 6_000


def indicators(text: bytes) -> np.ndarray:
    """Which hashed sequences of one to four bytes occur in a text, how long it is and how often a word follows itself.

    The last two are single indicators, one per power of two of the words and one per power of four of the share.
    """
    found = np.zeros(FEATURES, bool)
    words = text.split()
    again = sum(map(eq, words, words[1:]))
    found[len(words).bit_length()] = True
    found[64 + (len(words) // again).bit_length() // 2 if again else 100] = True
    code = np.frombuffer(text, np.uint8).astype(np.uint32)
    byte = code
    for n in range(1, 5):
        if n > 1:
            code = code[:-1] << np.uint32(8) | byte[n - 1 :]
        if not len(code):
            break
        found[(code * np.uint32(2654435761) + np.uint32(n * 0x1F35A7BD & 0xFFFFFFFF)) >> np.uint32(16)] = True
    return np.flatnonzero(found)


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the linear hinge-loss model for unit-length rows of scaled indicators; the last one is the bias.

    One dual variable per row is optimised at a time in random order while the primal weights are kept up to date.
    """
    weights = np.zeros(len(scale) + 1)
    values = []
    for row in rows:
        value = scale[row]
        values.append(np.append(value / max(np.linalg.norm(value), 1e-12), 1.0))
    rows = [np.append(row, len(scale)) for row in rows]
    # Rows of the rarer class weigh more, so both classes count alike.
    share = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    upper, dual = cost * 0.5 / share, np.zeros(len(rows))
    random = np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(len(rows)).tolist():
            row, value, label = rows[i], values[i], labels[i]
            gradient = label * (weights[row] @ value) - 1
            new = min(max(dual[i] - gradient / (value @ value), 0.0), upper[i])
            if new != dual[i]:
                weights[row] += (new - dual[i]) * label * value
                dual[i] = new
    return weights


@dataclass
class QualityModel:
    """Weights of scaled indicators, and the line that turns margins into probabilities."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        value = self.scale[row]
        return float(self.weights[row] @ value / max(np.linalg.norm(value), 1e-12) + self.weights[-1])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -500, 500))))


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits held-back margins best."""
    features = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(labels > 0, ((labels > 0).sum() + 1) / ((labels > 0).sum() + 2), 1 / ((labels < 0).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(100):
        found = 1 / (1 + np.exp(-features @ line))
        hessian = (features.T * (found * (1 - found))) @ features + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(hessian, features.T @ (target - found) - 1e-3 * line), -2, 2)
    return float(line[0]), float(line[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit to the texts whose ``quality`` in ``labels`` (``doc_id``, ``quality``) is 0 or 1; other labels are ignored.

    With labels of one class only, or none, every text gets the same score.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    labelled = texts(docs, id_col, text_col).join(broadcast_if_small(known), "doc_id").select("doc_id", "text", "quality")

    def count(batches):
        found, rows = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for text, quality in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found[quality, indicators(text)] += 1
                rows[quality] += 1
        used = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(found[0, used], rows[0])), pa.array(np.append(found[1, used], rows[1]))],
            ["feature", "bad", "good"],
        )

    sums = labelled.mapInArrow(count, "feature int, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    totals = sums[sums["feature"] == -1]
    bad, good = (int(totals[c].sum()) for c in ("bad", "good"))
    scale = np.zeros(FEATURES)
    if not (bad and good):
        return QualityModel(scale, np.zeros(FEATURES + 1), 0.0, 0.0 if bad == good else 5.0 if good else -5.0)
    counts = sums[sums["feature"] >= 0]
    scale[counts["feature"]] = np.log((counts["good"] + 1) / (good + 2)) - np.log((counts["bad"] + 1) / (bad + 2))

    def features(batches):
        for batch in batches:
            rows = [indicators(t).astype(np.uint16).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["doc_id", "row", "quality"])

    share = min(1.0, fit_rows / (bad + good))
    dealt = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = dealt.mapInArrow(features, "doc_id long, row binary, quality int").limit(fit_rows).toPandas().sort_values("doc_id")
    rows = [np.frombuffer(r, np.uint16) for r in sample["row"]]
    signs = np.where(sample["quality"] == 1, 1.0, -1.0)
    back = np.arange(len(rows)) % 5 == 4
    if len(set(signs[~back])) < 2 or len(set(signs[back])) < 2:
        back = np.zeros(len(rows), bool)
    weights = dual_coordinate_descent([r for r, b in zip(rows, back) if not b], scale, signs[~back])
    model = QualityModel(scale, weights, 1.0, 0.0)
    held = back if back.any() else ~back
    margins = np.array([model.margin(r) for r, h in zip(rows, held) if h])
    model.slope, model.offset = _calibrated(margins, signs[held])
    return model


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """The score of each text (0 to 1, higher for better ones); an empty or NULL one gets the score of no features."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return text.map(model.score).astype(float)

    return score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: every fourth by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
