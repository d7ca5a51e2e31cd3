"""Quality classifier: Naive Bayes ratios as features of a linear support vector machine.

A text is the set of its n-grams: words, runs of punctuation, and pairs of neighbours. A word that repeats
the one before it counts as a sign of its own, so that stuttering texts resemble each other. Each n-gram has the value
of its log ratio between good and bad documents, and a text's values have unit length. On these a hinge-loss
model is fitted by dual coordinate descent. A logistic curve, fitted on labelled documents
that the model has not seen, turns its margins into probabilities.

The model learns from a bounded sample of labelled documents, so that the driver can fit it; all documents are scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged
from eventlake.llm.words import column

#: An n-gram is used if at least this many documents of the sample have it.
LEAST_DOCUMENTS = 5

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
_REPEATED = "="


def ngrams(text: str) -> Iterator[str]:
    """The words, punctuation runs and pairs of neighbours of a text, in order."""
    last = before = None
    for match in _TOKEN.finditer(text):
        token = _REPEATED if match[0] == last else match[0]
        yield token
        if before is not None:
            yield f"{before} {token}"
        last, before = match[0], token


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear model with hinge loss; the last one is the bias.

    Row i has ``values`` at the places ``rows[i]``. Dual coordinate descent: each document's multiplier
    is moved to its best value between 0 and ``cost`` while the others stand still, in a new order each pass.
    """
    weights, signs = np.zeros(len(values) + 1), np.where(good, 1.0, -1.0)
    vectors = [_unit(values[at]) for at in rows]
    multipliers, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            at, vector = rows[i], vectors[i]
            slack = signs[i] * (weights[at] @ vector + weights[-1]) - 1
            moved = min(max(multipliers[i] - slack / (vector @ vector + 1), 0.0), cost) - multipliers[i]
            if moved:
                multipliers[i] += moved
                weights[at] += moved * signs[i] * vector
                weights[-1] += moved * signs[i]
                largest = max(largest, abs(moved))
        if largest < 1e-3:
            break
    return weights


def _unit(vector: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vector)
    return vector / length if length else vector


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities; the targets stay off 0 and 1, so both are finite."""
    n = np.array([(~good).sum(), good.sum()])
    targets = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        bend = (inputs * (chance * (1 - chance))) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, inputs @ (targets - chance))
        curve += step / max(1.0, np.abs(step).max())
    return float(curve[0]), float(curve[1])


class Model:
    """What the score of a text needs: for each n-gram its share of the margin and of the squared length."""

    def __init__(self, names: list[str], ratios: np.ndarray, weights: np.ndarray, curve: tuple[float, float]) -> None:
        self.ngrams = dict(zip(names, zip((weights[:-1] * ratios).tolist(), (ratios**2).tolist(), strict=True), strict=True))
        self.bias, self.curve = float(weights[-1]), curve

    def score(self, text: str) -> float:
        """The chance that a text is good; a text without known n-grams has that of the bias alone."""
        found = [self.ngrams[name] for name in {name for name in ngrams(text) if name in self.ngrams}]
        length = sum(square for _, square in found) ** 0.5
        margin = self.bias + (sum(share for share, _ in found) / length if length else 0.0)
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] * margin + self.curve[1], -30, 30))))


def fit_model(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> Model:
    """Learn from ``labels`` (doc_id, good boolean) of ``documents`` (doc_id, text).

    Uses at most ``most_labelled`` labelled ids, picked by their hash. Ids with contradicting labels are left out. If
    one of the two labels is missing, every text gets the smoothed share of good ones.
    """
    ids = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    ids = ids.agg(F.min("good").alias("good"), F.max("good").alias("highest")).where("good = highest")
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).select("doc_id", "good")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = staged(texts.join(F.broadcast(ids), "doc_id"), "labelled-texts")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, good in zip(column(batch, "text"), batch.column(2), strict=True):
                names = pa.array(set(ngrams(text.as_py())), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.repeat(good, len(names))], ["name", "good"])

    counts = sample.mapInArrow(terms, "name string, good boolean").groupBy("name")
    counts = counts.agg(F.count_if("good").alias("good"), F.count("*").alias("all")).where(F.col("all") >= LEAST_DOCUMENTS)
    table = counts.orderBy("name").toArrow()
    names, in_good, in_all = table["name"].to_pylist(), table["good"].to_numpy(), table["all"].to_numpy()
    places = sample.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({places.value[name] for name in ngrams(text.as_py()) if name in places.value}) for text in column(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "good", "at"])

    table = sample.mapInArrow(locate, "doc_id long, good boolean, at array<int>").orderBy("doc_id", "at").toArrow()
    good, rows = table["good"].to_numpy(), [at.values.to_numpy() for at in table["at"]]
    n_good, n_bad = int(good.sum()), int((~good).sum())
    ratios = np.log((in_good + 1) / (n_good + 2)) - np.log((in_all - in_good + 1) / (n_bad + 2))
    unseen = np.arange(len(good)) % 4 == 3
    if not (n_good and n_bad) or len(np.unique(good[unseen])) < 2:
        return Model([], np.zeros(0), np.zeros(1), (0.0, float(np.log((n_good + 1) / (n_bad + 1)))))
    weights = fit_hinge([at for at, out in zip(rows, unseen, strict=True) if not out], ratios, good[~unseen])
    margins = np.array([weights[at] @ _unit(ratios[at]) + weights[-1] for at, out in zip(rows, unseen, strict=True) if out])
    return Model(names, ratios, weights, fit_curve(margins, good[unseen]))


def quality_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Score each whole text: its row as ``document``, and ``score`` from 0 to 1, higher if it is likelier good.

    Null and empty texts have the score of a text without known n-grams. Further columns stay inside ``document``,
    whatever their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py() or "") for text in texts], pa.float64())

    return documents.select(F.struct("*").alias("document"), score(F.col("text").cast("string")).alias("score"))
