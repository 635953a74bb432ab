"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the character n-grams of its lower-cased words, each counted
once, with the words' borders marked.  From labelled texts every n-gram gets a naive Bayes
ratio: the logarithm of how much more often toxic texts contain it than others.  A linear
classifier with logistic loss is then fitted to features scaled by these ratios, which
keeps naive Bayes' prior knowledge where labels are few.

Fitting takes at most ``max_rows`` labelled texts, so its cost doesn't grow with the
corpus.  Scoring reads every whole text once, with an Aho-Corasick automaton of the n-grams.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.memo import Memo
from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

SIZES = (3, 4, 5, 6)
FOLDS = 5


def word_grams(word: str, sizes: tuple[int, ...] = SIZES) -> set[str]:
    """Character n-grams of a word between border marks."""
    marked = f" {word} "
    return {marked[i:i + n] for n in sizes for i in range(len(marked) - n + 1)}


class GramFinder:
    """Finds which of some n-grams a text's words contain, in one pass over the text."""

    def __init__(self, grams: list[str]):
        self._automaton = ahocorasick.Automaton()
        for k, gram in enumerate(grams):
            self._automaton.add_word(gram, k)
        if grams:
            self._automaton.make_automaton()

    def find(self, text: str | None) -> list[int]:
        """Places in the list of all n-grams that occur, in order; null is empty."""
        if not text or not len(self._automaton):
            return []
        marked = f" {' '.join(text.lower().split())} "
        return sorted(set(map(itemgetter(1), self._automaton.iter(marked))))


def fold(key: Column, folds: int = FOLDS) -> Column:
    """A stable fold from 0 to ``folds - 1``: CRC-32 of the key as text; null keys are in 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
               penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features, each worth its ``scale``.

    Accelerated gradient descent on the summed loss plus ``penalty / 2`` times the squared
    weights, until a step gains next to nothing.  Returns the weight each feature adds
    (scale included) and the intercept.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows]) if rows else owner
    value = scale[feature]
    weight, ahead = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    squares = np.bincount(owner, value ** 2, len(rows)) + 1
    rate = 1 / (penalty + 0.25 * squares.sum())
    # The bound on curvature above is loose: steps grow while the loss keeps falling.
    best = np.inf
    for step in range(steps):
        margin = np.bincount(owner, value * ahead[feature], len(rows)) + ahead[-1]
        loss = np.logaddexp(0, margin).sum() - margin @ labels + penalty / 2 * ahead[:-1] @ ahead[:-1]
        if loss > best:
            rate, ahead = rate / 3, weight.copy()
            best = np.inf
            continue
        if best - loss < 1e-6 * loss:
            break
        best = loss
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        gradient = np.append(np.bincount(feature, value * error[owner], len(scale)) + penalty * ahead[:-1],
                             error.sum())
        new = ahead - rate * gradient
        ahead = new + 0.8 * (new - weight)
        weight, rate = new, rate * 1.1
    return weight[:-1] * scale, float(weight[-1])


class ToxicityModel:
    """Weights of character n-grams, shared with all workers, and an intercept."""

    def __init__(self, spark: SparkSession, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept
        self._shared = spark.sparkContext.broadcast((weights, intercept))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get the intercept's."""
        shared = self._shared

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights, intercept = shared.value
            finder, values = GramFinder(list(weights)), np.array(list(weights.values()))
            for texts in batches:
                margins = np.array([intercept + values[finder.find(t.as_py())].sum() for t in texts])
                yield pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

        return scores(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", max_rows: int = 20_000, max_features: int = 50_000,
                 least_deviation: float = 3.5) -> ToxicityModel:
    """Fit the classifier on labelled documents outside fold 0.

    ``max_rows`` bounds the labelled rows used, picked by a hash of their id.  Features are
    the n-grams whose ratio lies ``least_deviation`` standard errors from zero, at most
    ``max_features`` of them.  A document labelled twice counts as toxic if any label says
    so; null labels are ignored.  Without labels of both kinds every score is next to 0.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .filter("id is not null and label is not null").filter(fold(F.col("id")) != 0)
             .groupBy("id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    sample = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .join(F.broadcast(known), "id").select("label", "text"), "toxicity_sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(spark, {}, -np.inf)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()

        def gathered() -> pa.RecordBatch:
            names = list(found[0].keys() | found[1].keys())
            rows = pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([found[1][g] for g in names], pa.int64()),
                 pa.array([found[0][g] for g in names], pa.int64())], ["gram", "p", "q"])
            found[0].clear(), found[1].clear()
            return rows

        grams = Memo(lambda w: tuple(word_grams(w)), 10_000)
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                words = set((text.as_py() or "").lower().split())
                found[label.as_py()].update(set().union(*map(grams.__getitem__, words)))
                if len(found[0]) + len(found[1]) > 300_000:
                    yield gathered()
        yield gathered()

    ratio = F.log(((F.col("p") + 1) / (toxic + 2)) / ((F.col("q") + 1) / (clean + 2)))
    error = F.sqrt(1 / (F.col("p") + 1) + 1 / (F.col("q") + 1))
    chosen = (sample.mapInArrow(count, "gram string, p long, q long")
              .groupBy("gram").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
              .select("gram", ratio.alias("ratio"), F.abs(ratio / error).alias("deviation"))
              .filter(F.col("deviation") >= least_deviation)
              .orderBy(F.desc("deviation"), "gram").limit(max_features).collect())
    grams = [r["gram"] for r in chosen]
    shared = spark.sparkContext.broadcast(grams)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = GramFinder(shared.value)
        for batch in batches:
            rows = [finder.find(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))],
                                             ["label", "features"])

    rows = sample.mapInArrow(mark, "label int, features array<int>").toArrow()
    weights, intercept = fit_linear(
        [np.asarray(x, dtype=np.int64) for x in rows["features"].to_pylist()],
        rows["label"].to_numpy().astype(float), np.array([r["ratio"] for r in chosen]))
    return ToxicityModel(spark, {g: float(w) for g, w in zip(grams, weights) if w}, intercept)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of the ids is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
