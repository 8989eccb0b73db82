"""Tells the language of a text.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams.
It is trained with the follow-the-regularised-leader rule under an elastic-net
penalty, which leaves most weights at zero, and its scores are calibrated by a
temperature. How many texts an n-gram occurs in is counted over all labelled
texts; the weights are fitted to a bounded sample of them. Rare languages have a
larger share in it, which the scores make up for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written_for_join

#: N-grams are hashed to this many features.
FEATURES = 1 << 15
#: Brings the shares of single n-grams, which are small, near one.
SCALE = 100.0
#: So many different texts of a language are sampled at least, or all it has.
LEAST_TEXTS = 100


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per feature its weight for each of them, document frequency included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _features(text: str) -> np.ndarray:
    """Hashed features of every bigram and trigram of code points of the lower-cased text."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    pairs = points[:-1] * np.uint32(0x9E3779B1) ^ points[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ points[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs * np.uint32(0x9E3779B1), triples * np.uint32(0x85EBCA77)]) >> np.uint32(17)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            found += np.bincount(_features(text.as_py()), minlength=FEATURES) > 0
            n += 1
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at], pa.int32()), pa.array(np.r_[n, found[at]], pa.int64())], ["feature", "n"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its language, features and how often each occurs."""
    for batch in batches:
        rows = [np.unique(_features(text.as_py()), return_counts=True) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f.astype(np.int32) for f, _ in rows], pa.list_(pa.int32())), pa.array([c.astype(np.float32) / c.sum() for _, c in rows], pa.list_(pa.float32()))],
            ["lang", "features", "share"],
        )


def _mean_weights(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The mean of the features' weights. Those of long texts are counted first, so memory doesn't grow with the text times the languages."""
    if len(features) <= FEATURES:
        return weights[features].mean(axis=0, dtype=np.float64)
    return np.bincount(features, minlength=FEATURES) @ weights.astype(np.float64) / len(features)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_the_leader(rows: list, n_languages: int, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal updates, one text at a time; the last feature is the bias, which isn't penalised."""
    z, squares = np.zeros((FEATURES + 1, n_languages)), np.zeros((FEATURES + 1, n_languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rate = (beta + np.sqrt(squares[at])) / alpha + l2
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / rate)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            language, at, value = rows[k]
            w = weights(at)
            error = _softmax(value @ w)
            error[language] -= 1
            gradient = value[:, None] * error
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / alpha
            z[at] += gradient - step * w
            squares[at] += gradient**2
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def train_language_model(labelled: DataFrame, sample_rows: int = 3000, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """Fits a model to ``text`` and ``lang``; rows with a NULL in either are left out.

    About ``sample_rows`` rows, and ``LEAST_TEXTS`` more per language at most,
    fit the weights and the temperature. They are picked by a hash of their text
    and each taken once; only their n-gram counts reach the driver. Every
    labelled language is among them. Without any labelled row the model knows no
    language.
    """
    labelled = labelled.select("lang", "text").dropna()
    counts = labelled.select("text").mapInArrow(_document_counts, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["feature"], counts["n"], strict=True))
    n = int(counts.pop(-1, 0))
    seen = np.zeros(FEATURES)
    seen[list(counts)] = list(counts.values())
    rarity = np.log((1 + n) / (1 + seen)) + 1
    # Copies share a hash: a text with very many would otherwise bring all of them.
    texts = F.approx_count_distinct("text")
    share = F.least(F.lit(1.0), F.greatest(F.lit(sample_rows / max(n, 1)), LEAST_TEXTS / texts))
    shares = written_for_join(labelled.groupBy("lang").agg(share.alias("share")), "language-shares")
    place = F.shiftrightunsigned(F.xxhash64("text"), 12) / float(1 << 52)
    sampled = labelled.join(shares, "lang").where(place < F.col("share")).select("lang", "text").distinct()
    picked = sampled.mapInArrow(
        _frequencies, "lang string, features array<int>, share array<float>"
    )
    sample = picked.toPandas()
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    rows = [
        (languages.index(lang), np.r_[at, FEATURES], np.r_[value * rarity[at] * SCALE, 1.0])
        for lang, at, value in zip(sample["lang"], sample["features"], sample["share"], strict=True)
    ]
    # Every fifth text of a language is held out, so that each has some to learn from.
    spared = (sample.groupby("lang").cumcount() % 5 == 4).tolist()
    fitted = [row for row, out in zip(rows, spared, strict=True) if not out]
    weights, bias = _follow_the_leader(fitted, len(languages), epochs, alpha, beta, l1, l2)
    held_out = [row for row, out in zip(rows, spared, strict=True) if out] or fitted
    scores = np.array([value[:-1] @ weights[at[:-1]] + bias for _, at, value in held_out])
    truth = np.array([language for language, _, _ in held_out])
    temperatures = np.geomspace(0.1, 10, 41)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in temperatures]
    folded = (weights * rarity[:, None] * SCALE).astype(np.float32)
    temperature = float(temperatures[int(np.argmin(losses))])
    # A language sampled more densely than others is less likely by that much.
    taken = {row["lang"]: row["share"] for row in shares.collect()}
    bias = bias - temperature * np.log([taken[lang] for lang in languages])
    return LanguageModel(languages, folded, bias, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    Texts that are NULL or have no letter get ``und`` and a score of 0, as do
    all texts if the model knows no language. Columns already named so are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = []
        for value in texts:
            if value is None or not known.languages or not any(map(str.isalpha, value)):
                out.append(("und", 0.0))
                continue
            chance = _softmax((_mean_weights(known.weights, _features(value)) + known.bias) / known.temperature)
            best = int(np.argmax(chance))
            out.append((known.languages[best], min(1.0, float(chance[best]))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("__found", predict(F.col(text))).select(*others, "__found.lang_pred", "__found.score")
