"""Language identification.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character n-grams. Document frequencies come from every labelled text. The
weights are fitted on a bounded sample with follow-the-regularised-leader
updates, whose elastic-net penalty leaves most weights at exactly zero. A
temperature fitted on held-back rows then makes the scores honest
probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
SPACE = np.uint32(32)
#: Characters hashed at once, which bounds memory for huge texts.
CHAR_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    labels: list[str]
    idf: np.ndarray       # per feature
    weights: np.ndarray   # feature x label
    bias: np.ndarray      # per label
    temperature: float
    bits: int


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, bits: int) -> np.ndarray | None:
    """How often each hashed 1-, 2- and 3-gram occurs, or None without letters.

    Letters are lower-cased and everything else counts as a blank. Grams of
    blanks alone are left out.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, SPACE)
    counts = np.zeros(1 << bits, np.int64)
    shift = np.uint32(32 - bits)
    for at in range(0, len(codes), CHAR_BLOCK):
        block, blank = codes[at:at + CHAR_BLOCK + 2], ~is_letter[at:at + CHAR_BLOCK + 2]
        for size in (1, 2, 3):
            n = min(CHAR_BLOCK, len(block) - size + 1)
            if n <= 0:
                break
            hashed, empty = np.full(n, size, np.uint32), np.ones(n, bool)
            for i in range(size):
                hashed = (hashed ^ block[i:i + n]) * MULTIPLIERS[i]
                hashed ^= hashed >> np.uint32(15)
                empty &= blank[i:i + n]
            hashed *= MULTIPLIERS[0]
            counts += np.bincount((hashed >> shift)[~empty], minlength=len(counts))
    return counts


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / max(float(np.linalg.norm(weighted)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame, bits: int) -> tuple[np.ndarray, int]:
    """Over all rows of ``texts(text)``: in how many each feature occurs, and how
    many have letters. Tasks return one sum each, so the driver gets one row
    per feature."""
    rows_with_letters = 1 << bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(rows_with_letters + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (counts := ngram_counts(text, bits)) is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": used, "n": seen[used]})

    summed = (texts.mapInPandas(count, "feature long, n long").groupBy("feature")
              .agg(F.sum("n").alias("n")).toPandas())
    frequencies = np.zeros(rows_with_letters + 1)
    frequencies[summed["feature"].to_numpy(np.int64)] = summed["n"].to_numpy()
    return frequencies[:-1], int(frequencies[-1])


def _sample(labelled: DataFrame, labels: dict[str, int], rows_per_label: int,
            bits: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """About ``rows_per_label`` distinct texts of each label, picked by a hash, as
    (label index, features, counts), in a fixed order. Copies count once: they
    share a hash, so a text with very many copies would otherwise come whole."""
    rates = F.create_map(*(F.lit(x) for label, n in labels.items()
                           for x in (label, rows_per_label / n)))
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = labelled.where(chance < F.element_at(rates, F.col("label"))).distinct()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for label, text in zip(batch["label"], batch["text"], strict=True):
                if (counts := ngram_counts(text, bits)) is not None:
                    used = np.flatnonzero(counts)
                    rows.append((label, used.astype(np.int32), counts[used].astype(np.int32)))
            yield pd.DataFrame(rows, columns=["label", "features", "counts"])

    order = {label: i for i, label in enumerate(labels)}
    rows = picked.mapInPandas(features, "label string, features array<int>, counts array<int>").toPandas()
    sample = [(order[a], np.asarray(b), np.asarray(c))
              for a, b, c in zip(rows["label"], rows["features"], rows["counts"], strict=True)]
    return sorted(sample, key=lambda row: (row[2].sum(), len(row[1]), row[0], row[1].tobytes(),
                                           row[2].tobytes()))


def _fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], n_labels: int, n_features: int,
                 epochs: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Follow-the-regularised-leader with per-coordinate rates; rows hold the
    label, the feature indices and their TF-IDF values."""
    z, n = np.zeros((n_features, n_labels)), np.zeros((n_features, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            label, at, values = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            squared = gradient ** 2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(slice(None))


def _fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the smallest log loss on held-back rows."""
    if not len(truth):
        return 1.0
    grid = np.geomspace(0.02, 20, 120)
    losses = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean()
              for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit_language_model(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                       rows_per_label: int = 800, bits: int = 15, epochs: int = 4,
                       alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                       l2: float = 0.01) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a label and a text with letters.

    Document frequencies cover all of these rows. The regression is fitted on
    about ``rows_per_label`` distinct texts of each label, picked by a hash, so
    the driver's work does not grow with the table. A fifth of those texts
    sets the temperature. Without any usable row the model has no labels, and
    everything is undetermined.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")
                           ).where("label IS NOT NULL AND text IS NOT NULL")
    labels = {r.label: r.n for r in rows.groupBy("label").agg(F.approx_count_distinct("text").alias("n"))
              .orderBy("label").collect()}
    frequencies, n_texts = _document_frequencies(rows.select("text"), bits)
    idf = np.where(frequencies > 0, np.log((1 + n_texts) / (1 + frequencies)) + 1, 0)
    sample = _sample(rows, labels, rows_per_label, bits) if labels else []
    bias_feature = 1 << bits
    vectors = []
    for label, features, counts in sample:
        values = np.log1p(counts) * idf[features]
        values /= max(float(np.linalg.norm(values)), 1e-12)
        vectors.append((label, np.append(features, bias_feature), np.append(values, 1.0)))
    held_back = vectors[::5] if len(vectors) >= 50 else []
    fitted = [v for i, v in enumerate(vectors) if i % 5] if held_back else vectors
    weights = _fit_weights(fitted, len(labels), bias_feature + 1, epochs, alpha, beta, l1, l2)
    scores = np.array([values @ weights[features] for _, features, values in held_back])
    temperature = _fit_temperature(scores, np.array([v[0] for v in held_back], int))
    return LanguageModel(list(labels), idf, weights[:-1], weights[-1], temperature, bits)


def predict_language(model: LanguageModel, text: str | Column) -> Column:
    """``struct<lang_pred string, score double>`` for a text column.

    ``score`` is the calibrated probability of the label. Null texts, texts
    without a letter and models without labels give ``und`` with score 0. Of
    equally likely labels the first in order wins.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                counts = ngram_counts(text, model.bits) if model.labels else None
                if counts is None:
                    found.append((UNDETERMINED, 0.0))
                    continue
                scores = _tf_idf(counts, model.idf) @ model.weights + model.bias
                chances = _softmax(scores / model.temperature)
                best = int(np.argmax(chances))
                found.append((model.labels[best], float(chances[best])))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Otherwise a filter on the result would have every text looked at twice.
    return predict.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                    label_column: str = "lang", languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, or is in one of ``languages``.

    Null texts and texts without a letter go; these are the texts that
    :func:`predict_language` leaves undetermined. With ``languages``, texts predicted to be in
    another one go too, however low the score. Labels do not decide that, as they often name
    the language of a site and not that of the text. Rows with a null ``label_column`` get the
    predicted language there; without ``languages``, only their texts are looked at. All other
    columns stay as they are.

    A model without labels predicts nothing, so every text with a letter stays, and unlabelled
    rows stay unlabelled. A model that knows other languages only is refused, as it would drop
    every text.
    """
    kept = docs.where(F.col(text_column).rlike(r"\p{L}"))
    if not model.labels:
        return kept
    if languages is None:
        looked_at = F.when(F.col(label_column).isNull(), F.col(text_column))
    elif set(languages) & set(model.labels):
        looked_at = F.col(text_column)
    else:
        raise ValueError(f"no text is labelled as {', '.join(languages)}, only as {', '.join(model.labels)}")
    found = "_language"
    kept = kept.withColumn(found, predict_language(model, looked_at)["lang_pred"])
    if languages is not None:
        kept = kept.where(F.col(found).isin(list(languages)))
    return kept.withColumn(
        label_column, F.coalesce(label_column, F.nullif(found, F.lit(UNDETERMINED)))).drop(found)
