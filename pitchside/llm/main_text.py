"""Main-text extraction with a linear-chain conditional random field.

A page is a chain of leaf blocks, each main text or not. A block's features are
its ancestors' tags, the words in their classes and ids, and the shape of its
text; the chain adds how likely the label is to change between neighbours.
Training maximises the likelihood of labelled pages, decoding is Viterbi's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchside.llm.html_blocks import Block, leaf_blocks
from pitchside.llm.labelled_pages import labelled_pages


def _features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [*block.element.around, *block.element.section, f"words {min(words.bit_length(), 6)}", f"links {round(block.link_share * 2)}",
            "sentence" if block.text[-1] in ".!?…:\"'”»" else "no sentence", *["sign"] * ("©" in block.text)]


@dataclass
class ChainModel:
    """``weights`` favour main text where positive; ``change[a, b]`` scores label b after label a."""

    weights: dict[str, float]
    change: np.ndarray

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        if not blocks:
            return []
        scores = [sum(self.weights.get(f, 0.0) for f in _features(b)) for b in blocks]
        (stay0, to1), (to0, stay1) = self.change.tolist()
        other, main, back = 0.0, scores[0], []
        for score in scores[1:]:
            from0, from1 = other + to1 > main + stay1, other + stay0 >= main + to0
            back.append((not from1, not from0))
            other, main = (other + stay0 if from1 else main + to0), (other + to1 if from0 else main + stay1) + score
        path = [main > other]
        for previous in reversed(back):
            path.append(previous[path[-1]])
        return path[::-1]


def train_chain(pages: Iterable[str], steps: int = 250, rate: float = 0.3, penalty: float = 1e-3) -> ChainModel:
    """Fit on pages whose elements carry ``data-main``; unlabelled blocks count as other text.

    All pages run through the forward and backward passes together, one position at a time.
    """
    chains = [c for c in (leaf_blocks(p) for p in pages) if c]
    rows = [_features(b) for c in chains for b in c]
    names = {f: i for i, f in enumerate(sorted({f for r in rows for f in r}))}
    longest = max(map(len, chains))
    there = np.arange(longest) < np.array([[len(c)] for c in chains])
    gold = np.zeros(there.shape, dtype=int)
    gold[there] = [bool(b.element.main) for c in chains for b in c]
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        x[i, [names[f] for f in r]] = 1
    pairs = there[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
    w, change = np.zeros(len(names)), np.zeros((2, 2))
    past_w, past_change = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        own = np.zeros((*there.shape, 2))
        own[there, 1] = x @ w
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, axis=1) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(change + (own[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        expected = np.exp(ahead + behind - total)[there, 1]
        joint = np.exp(ahead[:, :-1, :, None] + change + (own + behind)[:, 1:, None, :] - total[..., None])
        up_w = x.T @ (gold[there] - expected) / len(chains) - penalty * w
        up_change = (seen - joint[pairs].sum(axis=0)) / len(chains) - penalty * change
        past_w += up_w ** 2
        past_change += up_change ** 2
        w += rate * up_w / np.sqrt(past_w)
        change += rate * up_change / np.sqrt(past_change)
    return ChainModel({f: float(w[i]) for f, i in names.items()}, change)


def main_text(html: str | None, model: ChainModel) -> str:
    """The page's main blocks, two line feeds apart; empty if there are none."""
    blocks = leaf_blocks(html, model.weights)
    return "\n\n".join(b.text for b, main in zip(blocks, model.labels(blocks)) if main)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text`` for each page; null html gives an empty text.

    Without a ``model``, one is trained on ``labelled_pages``. Character references
    are decoded and white space inside a block becomes one space.
    """
    model = model or train_chain(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    pages = pages.selectExpr(f"`{id_col}` AS id", f"`{url_col}` AS url", f"`{html_col}` AS html")
    return pages.mapInArrow(extract, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string")
