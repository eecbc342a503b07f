"""Toxicity by a weighted finite-state pattern grammar over the clauses of a text.

A lexicon turns each word into a symbol: insult, threat, intent, target, negation or
reporting verb. Small transducers then read the symbols of a clause. The insult and
threat transducers find attacks, and the target, negation and reported-speech
transducers mark whom an attack is aimed at, whether it is denied and whether it is
somebody else's. They are composed into one machine, so that a clause is read once and
each attack leaves it with all of its marks. A denied or quoted insult thus weighs
something else than a direct one.

The words for the grammar's own parts are listed here. Insults are learned: words and
word stems that labelled toxic texts use far more often than clean ones, each with its
log odds as weight. How much each kind of attack counts is learned from the same texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored

TEXTS_PER_LABEL = 6000
STEM_LETTERS = range(4, 9)
LEAST_TEXTS = 4
LEAST_LOG_ODDS = 1.0
ERRORS_BELOW = 2.5
OWN_SHARE = 0.8
KNOWN_WORDS = 1 << 19

OTHER, END, INSULT, THREAT, INTENT, TARGET, NEGATION, REPORT = range(8)

# The grammar's own words in English, German, French and Spanish.
GRAMMAR_WORDS = {
    THREAT: """kill hurt beat destroy burn shoot stab smash töten umbringen schlagen verprügeln verbrennen erschießen
        tuer frapper brûler détruire matar golpear quemar destruir""",
    INTENT: "will shall gonna going werde werden wirst vais va allons voy vamos va",
    TARGET: "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tu usted ustedes vosotros",
    NEGATION: "not never no isn aren don nobody nicht nie kein keine niemand pas jamais aucun aucune nunca jamás nadie ningún",
    REPORT: """said says wrote called calls claimed quoted reported sagte sagt schrieb nannte behauptete
        dit écrit appelé prétend dijo dice escribió llamó afirmó""",
}

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:,\n]")

Transducer = dict[tuple[int, int], tuple[int, int]]


def _marks(trigger: int, mark: int) -> Transducer:
    """Add ``mark`` to every attack that follows ``trigger`` within its clause."""
    moves: Transducer = {(0, trigger): (1, trigger), (1, END): (0, END)}
    for attack in range(8, 64):
        moves[1, attack] = (1, attack | mark)
    return moves


# An attack's symbol is 8 plus the bits of its marks.
PLAIN, MENACE, AIMED, DENIED, REPORTED = 8, 1, 2, 4, 16
_INSULTS: Transducer = {(0, INSULT): (0, PLAIN)}
_THREATS: Transducer = {(0, INTENT): (1, INTENT), (1, THREAT): (0, PLAIN | MENACE), (1, END): (0, END)}


def composed(first: tuple[Transducer, int], second: tuple[Transducer, int]) -> tuple[Transducer, int]:
    """The machine that feeds the output of ``first`` to ``second``; each comes with its number of states.

    A symbol for which a machine has no move passes through it unchanged.
    """
    (a, n_a), (b, n_b) = first, second
    moves: Transducer = {}
    for state in range(n_a * n_b):
        s, t = divmod(state, n_b)
        for symbol in range(64):
            to_s, passed = a.get((s, symbol), (s, symbol))
            to_t, out = b.get((t, passed), (t, passed))
            if (to_s * n_b + to_t, out) != (state, symbol):
                moves[state, symbol] = (to_s * n_b + to_t, out)
    return moves, n_a * n_b


def _clause_machine() -> Transducer:
    machine = (_INSULTS, 1)
    for part in ((_THREATS, 2), (_marks(TARGET, AIMED), 2), (_marks(NEGATION, DENIED), 2), (_marks(REPORT, REPORTED), 2)):
        machine = composed(machine, part)
    return machine[0]


CLAUSE_MACHINE = _clause_machine()
_FIXED = {word: symbol for symbol, words in GRAMMAR_WORDS.items() for word in words.split()} | dict.fromkeys(".!?;:,\n", END)


def features_of_word(word: str) -> list[str]:
    """The word itself and its stems, the longest first; a stem ends with a star."""
    return [word, *(word[:n] + "*" for n in reversed(STEM_LETTERS) if n <= len(word))]


class _Symbols(dict[str, tuple[int, float] | None]):
    """Symbol and weight of every word, found when first asked for; None for words without a part in the grammar."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if word in _FIXED:
            found = (_FIXED[word], 1.0)
        else:
            weight = next((self.weights[f] for f in features_of_word(word) if f in self.weights), None)
            found = weight and (INSULT, weight)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found


def attacks(text: str, symbols: _Symbols) -> tuple[list[list[tuple[int, float]]], int]:
    """Attacks of each clause that has any, as ``(marks, weight)``, and the number of words and stops read."""
    tokens = _TOKEN.findall(text.lower())
    state, clause, clauses = 0, [], []
    for symbol, weight in filter(None, map(symbols.__getitem__, tokens)):
        state, out = CLAUSE_MACHINE.get((state, symbol), (state, symbol))
        if out >= PLAIN:
            clause.append((out, weight))
        elif symbol == END and clause:
            clauses.append(clause)
            clause = []
    return clauses + [clause] * bool(clause), len(tokens)


def evidence(text: str, symbols: _Symbols) -> list[float]:
    """What the model weighs: attacks in all, by mark and by clause, against the length of the text."""
    clauses, words = attacks(text, symbols)
    found = [attack for clause in clauses for attack in clause]
    by_mark = [math.log1p(sum(w for marks, w in found if marks & mark)) for mark in (PLAIN, MENACE, AIMED, DENIED, REPORTED)]
    strongest = max((sum(w for _, w in clause) for clause in clauses), default=0.0)
    return [1.0, *by_mark, math.log1p(strongest), math.log1p(len(clauses)), math.log1p(words)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting words and stems, and of each piece of evidence."""

    insults: dict[str, float]
    weights: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        symbols = _Symbols(self.insults)
        return lambda text: float(_logistic(np.array(evidence(text, symbols)) @ self.weights))


# Where the weights start and are drawn to: attacks speak for toxicity, denials, quotations and length against it.
_EXPECTED = np.array([-3.0, 1.0, 0.5, 0.3, -0.3, -0.3, 1.0, 0.0, -0.3])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to about ``TEXTS_PER_LABEL`` distinct texts of each label, chosen by the digest of the text.

    Only digests are joined with all labels. The texts of the chosen documents, one for
    each digest, are then picked out by their ids, which are few enough to broadcast.
    """
    digests = docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("digest"))
    known = stored(digests.join(labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
                   .groupBy("toxic", "digest").agg(F.min("doc_id").alias("doc_id")), "labelled-digests")
    rates = {row.toxic: min(1.0, TEXTS_PER_LABEL / row["count"]) for row in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("toxic") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))
    chosen = known.filter(draw < rate).select("doc_id", "toxic")
    return stored(docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", "toxic"), "toxicity-training")


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each word and stem occurs."""
    clean, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else clean).update({f for word in set(_TOKEN.findall(text.lower())) for f in features_of_word(word)})
    features = list(clean | toxic)
    yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), pa.array([clean[f] for f in features], pa.int64()),
                                      pa.array([toxic[f] for f in features], pa.int64())], ["feature", "clean", "toxic"])


def _insults(texts: DataFrame) -> dict[str, float]:
    """Log odds of the words and stems that are surely more frequent in toxic texts.

    A stem is left out where a single word makes up most of its texts.
    """
    totals = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    counts = (texts.mapInArrow(_feature_counts, "feature string, clean bigint, toxic bigint").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(F.col("toxic") >= LEAST_TEXTS))
    odds = (F.log((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = counts.withColumn("odds", odds).filter(F.col("odds") - ERRORS_BELOW * error > LEAST_LOG_ODDS).collect()
    most: dict[str, int] = {}
    for row in found:
        if not row.feature.endswith("*"):
            for stem in features_of_word(row.feature)[1:]:
                most[stem] = max(most.get(stem, 0), row.toxic)
    return {row.feature: row.odds for row in found if most.get(row.feature, 0) < OWN_SHARE * row.toxic}


def _evidence_rows(insults: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(insults)
        for batch in batches:
            found = [evidence(text, symbols) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], ["evidence", "toxic"])
    return run


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn insults and weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, where toxic is 0 or 1.

    Learning takes at most about ``TEXTS_PER_LABEL`` distinct texts of each label; rows
    without text or label are passed over. The driver receives the entries of the
    lexicon and nine numbers for each of these texts. Without labelled rows no word
    is an insult and every text scores low.
    """
    texts = _training_texts(docs, labels)
    insults = _insults(texts)
    rows = sorted(texts.mapInArrow(_evidence_rows(insults), "evidence array<double>, toxic int").collect())
    x = np.array([row.evidence for row in rows]).reshape(-1, _EXPECTED.size)
    y, weights = np.array([row.toxic for row in rows], np.float64), _EXPECTED.copy()
    for _ in range(30):
        p = _logistic(x @ weights)
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(weights.size)
        weights += np.linalg.solve(curvature, x.T @ (y - p) - (weights - _EXPECTED))
    return ToxicityModel(insults, weights)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the whole text of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, score, predicted``: score lies between 0 and 1 and predicted is 1
    from 0.5 on. A null text counts as empty and gets the score of a text without
    attacks. Repeated rows and null ids are scored like any other; other columns are
    not read, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = [score(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
