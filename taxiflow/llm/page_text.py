"""Main text of web pages, labelled block by block with a linear-chain conditional random field.

A page is a sequence of leaf blocks of its element tree. Each is article text or
not, judged by the elements and class names around it, by its text, and by the
label of the block before it. The weights are fitted to labelled pages by gradient
ascent on the likelihood; the best labelling of a page is found by Viterbi search.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.labelled_pages import labelled_pages
from taxiflow.llm.page_blocks import page_blocks

TRAINING_PAGES = 600
EPOCHS = 6
RATE = 0.2
DECAY = 1e-5


@dataclass(frozen=True)
class BlockModel:
    """``weights`` speak for article text; ``stay`` and ``change`` for the label before, ``(rest, article)``."""

    weights: dict[str, float]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, evidence: list[float]) -> list[bool]:
        """Most likely labelling of a page, given the evidence for article text in each block."""
        rest, article, back = 0.0, 0.0, []
        for k, e in enumerate(evidence):
            (rr, ra), (ar, aa) = self.follow if k else ((0.0, 0.0), (0.0, 0.0))
            back.append((article + ar > rest + rr, article + aa >= rest + ra))
            rest, article = max(rest + rr, article + ar), max(rest + ra, article + aa) + e
        labels, label = [], article > rest
        for from_rest, from_article in reversed(back):
            labels.append(label)
            label = from_article if label else from_rest
        return labels[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def _expected(evidence: list[float], follow: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Chance of article text in each block and expected label changes, by the forward and backward sums."""
    n = len(evidence)
    forward, backward = [(0.0, evidence[0])], [(0.0, 0.0)] * n
    for e in evidence[1:]:
        r, a = forward[-1]
        forward.append((_log_add(r + follow[0][0], a + follow[1][0]), _log_add(r + follow[0][1], a + follow[1][1]) + e))
    for k in range(n - 2, -1, -1):
        r, a = backward[k + 1][0], backward[k + 1][1] + evidence[k + 1]
        backward[k] = (_log_add(follow[0][0] + r, follow[0][1] + a), _log_add(follow[1][0] + r, follow[1][1] + a))
    total = _log_add(*forward[-1])
    moves = [[0.0, 0.0], [0.0, 0.0]]
    for k in range(1, n):
        for i in (0, 1):
            for j in (0, 1):
                moves[i][j] += exp(forward[k - 1][i] + follow[i][j] + (evidence[k] if j else 0.0) + backward[k][j] - total)
    return [exp(f[1] + b[1] - total) for f, b in zip(forward, backward)], moves


def _examples(pages: list[list[tuple[str, bool]]]) -> Iterator[tuple[list[set[str]], list[bool]]]:
    """Features and labels of the blocks of labelled pages; a mark in the text carries the label through the parser."""
    for page in pages:
        html = "".join(re.sub(">(?=[^<])", ">\x02", part) if article else part for part, article in page)
        features, labels = [], []
        for text, context, own in page_blocks(html):
            plain = text.replace("\x02", "").strip()
            if plain:
                features.append({*context, *own, "any"})
                labels.append("\x02" in text)
        if features:
            yield features, labels


def train_block_model(pages: list[list[tuple[str, bool]]] | None = None) -> BlockModel:
    """Fit the field to labelled pages, by default to generated ones in many layouts."""
    examples = list(_examples(labelled_pages(TRAINING_PAGES) if pages is None else pages))
    weights, follow = defaultdict(float), [[0.0, 0.0], [0.0, 0.0]]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for features, labels in examples:
            chance, moves = _expected([sum(weights[f] for f in own) for own in features], follow)
            for own, label, p in zip(features, labels, chance):
                for f in own:
                    weights[f] += rate * (label - p) - DECAY * weights[f]
            for before, label in zip(labels, labels[1:]):
                moves[before][label] -= 1
            for i in (0, 1):
                for j in (0, 1):
                    follow[i][j] -= rate * moves[i][j] / 10
    return BlockModel(dict(weights), (tuple(follow[0]), tuple(follow[1])))


def main_text(html: str, model: BlockModel, known: dict[frozenset[str], float] | None = None) -> str:
    """Article text of one page: its blocks in page order, joined by one space."""
    known = {} if known is None else known
    blocks, weight = page_blocks(html), model.weights.get
    evidence = []
    for _, context, own in blocks:
        if context not in known:
            known[context] = weight("any", 0.0) + sum(weight(f, 0.0) for f in context)
        evidence.append(known[context] + sum(weight(f, 0.0) for f in own))
    return " ".join(text for (text, *_), article in zip(blocks, model.labels(evidence)) if article)


def _extract(model: BlockModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[frozenset[str], float] = {}
            texts = [main_text(html.as_py() or "", model, known) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    return run


def page_texts(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``.

    Returns ``page_id, url, text, n_chars``. A page without article text, or with a
    null or empty ``html``, has an empty text. Malformed pages are read as browsers
    read them, as far as block boundaries go. Repeated rows are read each, other
    columns are ignored, and an empty table gives an empty result.
    """
    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        _extract(model), "page_id bigint, url string, text string, n_chars bigint")
