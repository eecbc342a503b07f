"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, runs of 3 and 4 bytes
hashed into ``BUCKETS`` rows. Embeddings and the softmax layer are trained together
by stochastic gradient descent on a bounded sample of labelled texts. Scores are
then calibrated on labelled texts kept out of training and on noise, the same texts with
their letters shuffled. The score below which a prediction is rejected lies in the gap
between the two; short texts, which say less, are held to less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored

BUCKETS = 1 << 15
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 500
TRAINING_TEXTS = 20_000
EPOCHS = 6
RATE = 0.5
FULL_EVIDENCE_BYTES = 100
WINDOW_BYTES = 1 << 20
UNKNOWN = "und"

_SUBWORDS = ((3, 0x9E3779B1), (4, 0x85EBCA77))
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
for _first in b"Aa":
    _LETTERS[_first:_first + 26] = np.arange(ord("a"), ord("z") + 1)


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Bucket of every subword of ``text``, in windows; all but letters count as a word's edge."""
    for start in range(0, max(len(text), 1), WINDOW_BYTES):
        window = np.frombuffer(text[start:start + WINDOW_BYTES + 3], np.uint8)
        codes = np.r_[np.uint32(0), _LETTERS[window], np.uint32(0)]
        codes = codes[np.r_[True, (codes[1:] | codes[:-1]) > 0]]
        for n, factor in _SUBWORDS:
            if codes.size < n:
                continue
            h = codes[:codes.size - n + 1] * np.uint32(factor)
            for k in range(1, n):
                h = (h ^ codes[k:codes.size - n + 1 + k]) * np.uint32(factor)
            yield (h >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds the softmax layer applied to each bucket's embedding."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += np.bincount(found, minlength=BUCKETS) @ self.weights if found.size > BUCKETS else self.weights[found].sum(axis=0)
            n += found.size
        return _softmax((total / max(n, 1) + self.bias) / self.temperature)


    def accepts(self, score: float, n_bytes: int) -> bool:
        """Whether a text of this length and score is language, not noise."""
        chance = 1 / len(self.languages)
        return score >= chance + (self.least_score - chance) * min(1.0, n_bytes / FULL_EVIDENCE_BYTES)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def shuffled_letters(text: str) -> str:
    """Noise with the letters of ``text``, its words as long as before."""
    letters = [c for c in text if c.isalpha()]
    mixed = iter(np.random.default_rng(len(text)).permutation(len(letters)).tolist())
    return "".join(letters[next(mixed)] if c.isalpha() else c for c in text)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct subword buckets of each text with their shares, and of noise made from texts held back."""
    for batch in batches:
        rows, texts = [], list(zip(*(batch.column(c).to_pylist() for c in ("lang", "held_back", "text"))))
        texts = [(*t, False) for t in texts] + [(lang, True, shuffled_letters(text.decode("utf-8", "replace")).encode(), True)
                                                for lang, held_back, text in texts if held_back and len(text) >= FULL_EVIDENCE_BYTES]
        for _, _, text, _ in texts:
            counts = sum((np.bincount(found, minlength=BUCKETS) for found in subwords(text)), np.zeros(BUCKETS))
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.int32).tobytes(), (counts[used] / max(counts.sum(), 1)).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t[0] for t in texts], pa.string()), pa.array([t[1] for t in texts], pa.bool_()),
             pa.array([t[3] for t in texts], pa.bool_()), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[1] for r in rows], pa.binary())], ["lang", "held_back", "noise", "buckets", "shares"])


def _training_rows(labelled: DataFrame) -> DataFrame:
    """Distinct texts of every language, chosen by the digest of the text.

    Each language has about ``ROWS_PER_LANGUAGE``, or an equal share of ``TRAINING_TEXTS`` if that is less."""
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    distinct = known.select("lang", F.xxhash64("text").alias("digest")).distinct()
    counts = stored(distinct.groupBy("lang").agg(F.count("*").alias("n")), "language-counts")
    wanted = min(float(ROWS_PER_LANGUAGE), TRAINING_TEXTS / max(counts.count(), 1))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return (known.join(counts, "lang").filter(draw < F.lit(wanted) / F.col("n"))
            .select("lang", "text").distinct().select("lang", F.col("text").cast("binary").alias("text"), (F.crc32("text") % 4 == 0).alias("held_back"))
            .mapInArrow(_features, "lang string, held_back boolean, noise boolean, buckets binary, shares binary"))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on ``labelled(text, lang)``; rows without text or language are passed over.

    The driver receives the subword shares of about ``TRAINING_TEXTS`` texts at most, rows
    of bounded size. Without labelled rows every text is rejected.
    """
    rows = sorted(_training_rows(labelled).collect(), key=lambda r: (r.lang, len(r.buckets), r.buckets))
    noise, rows = [r for r in rows if r.noise], [r for r in rows if not r.noise]
    languages = sorted({r.lang for r in rows})
    examples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32), languages.index(r.lang)) for r in rows]
    kept_out = [e for e, r in zip(examples, rows) if r.held_back] or examples
    learned = [e for e, r in zip(examples, rows) if not r.held_back] or examples
    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        for i in random.permutation(len(learned)):
            buckets, shares, language = learned[i]
            mean = shares @ vectors[buckets]
            error = _softmax(mean @ layer + bias)
            error[language] -= 1
            rate = RATE * (1 - epoch / EPOCHS)
            vectors[buckets] -= rate * len(buckets) * shares[:, None] * (layer @ error)[None, :] / 10
            layer -= rate * np.outer(mean, error)
            bias -= rate * error / 10
    weights = vectors @ layer
    if not examples:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 2.0)
    logits = np.array([shares @ weights[buckets] + bias for buckets, shares, _ in kept_out])
    truth = np.array([language for *_, language in kept_out])

    noise_logits = np.array([np.frombuffer(r.shares, np.float32) @ weights[np.frombuffer(r.buckets, np.int32)] + bias for r in noise]).reshape(-1, len(languages))

    def calibrated(temperature: float, of: np.ndarray) -> np.ndarray:
        return np.array([_softmax(row / temperature) for row in of]).reshape(-1, len(languages))

    def loss(temperature: float) -> float:
        """Labelled texts should get their language, noise every language alike."""
        own = calibrated(temperature, logits)[np.arange(len(truth)), truth]
        return float(-np.log(np.maximum(np.r_[own, calibrated(temperature, noise_logits).ravel()], 1e-12))
                     @ np.r_[np.full(own.size, 1 / own.size), np.full(noise_logits.size, 1 / max(noise_logits.size, 1))])

    temperature = float(min(np.geomspace(0.05, 20, 40), key=loss))
    lowest = float(calibrated(temperature, logits).max(axis=1).min())
    chance = 1 / len(languages)
    typical_noise = float(np.median(calibrated(temperature, noise_logits).max(axis=1))) if noise else chance
    least = (lowest + (typical_noise if typical_noise < lowest else chance)) / 2
    return LanguageModel(languages, weights.astype(np.float32), bias, temperature, least)


def _judged(model: LanguageModel, texts: pa.Array, has_letters: pa.Array) -> tuple[list[str], list[float], list[bool]]:
    """Language and score of each text, and whether the model accepts it."""
    names, scores = [], []
    for text, letters in zip(texts, has_letters.to_pylist()):
        found = model.scores(text.as_py()) if letters else np.zeros(1)
        names.append(model.languages[int(found.argmax())] if letters else UNKNOWN)
        scores.append(float(found.max()))
    return names, scores, [n != UNKNOWN and model.accepts(s, len(t.as_py())) for n, s, t in zip(names, scores, texts)]


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = _judged(model, batch.column("text"), batch.column("has_letters"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])
    return run


def _text_columns() -> tuple[Column, Column]:
    """The bytes of ``text``, and whether it has a letter."""
    return F.col("text").cast("binary").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row of ``docs(doc_id, text)`` from its whole text.

    Returns ``doc_id, lang_pred, score, accepted``. A text that is null or has no
    letter gets ``und`` with score 0 and is rejected, as are texts whose score lies
    below the model's calibrated limit for their length. Other columns, ``lang`` included, are not
    read; repeated rows are scored each, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), *_text_columns())
    return texts.mapInArrow(_predict(model), "doc_id bigint, lang_pred string, score double, accepted boolean")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all their columns."""
    def accepted(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        return pa.array(_judged(model, texts, has_letters)[2], pa.bool_())

    return docs.filter(F.arrow_udf(accepted, "boolean")(*_text_columns()))
