"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text between the tags that start or
end a block. Each block is described by the tags and attribute words of its
ancestors and by a few traits of its text. The field weighs these together
with its neighbours' labels, and Viterbi decoding finds the best labelling of
the whole page. Blocks labelled as main text are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.page_layouts import labelled_pages
from emberscope.llm.tables import free_name, read_table, text_slices

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
UNSEEN_TAGS = frozenset("script style noscript template textarea select svg iframe object canvas title button".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A new element with one of these tags ends an open one, unless a container of the second set lies between them.
ENDS_OPEN = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"})}
NO_PARAGRAPH_INSIDE = frozenset("td th li dd table div section article aside blockquote body".split())
# Of the unseen elements, those that only their own end tag ends.
SEALED_TAGS = frozenset("template noscript select object".split())
LABEL = "data-label"  # in training pages: "main" or "other", for everything inside an element
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Blocks(HTMLParser):
    """Collects ``(text, ancestor features, share of linked text, label)`` per leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...], str]] = []
        self.blocks: list[tuple[str, tuple[str, ...], float, str]] = []
        self.parts: list[str] = []
        self.open: Counter[str] = Counter()  # the tags on the stack
        self.linked = self.unseen = 0
        self.in_link = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, label = self.stack[-1] if self.stack else ("", (), "other")
            self.blocks.append((text, path, min(self.linked / len(text), 1.0), label))
        self.parts.clear()
        self.linked, self.in_link = 0, False

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` comes first."""
        if not any(self.open[t] for t in tags):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                for ended, _, _ in self.stack[i:]:
                    self.open[ended] -= 1
                    self.unseen -= ended in UNSEEN_TAGS
                del self.stack[i:]
                return
            if self.stack[i][0] in within:
                return

    def _push(self, tag: str, path: tuple[str, ...], label: str) -> None:
        self.stack.append((tag, path, label))
        self.open[tag] += 1
        self.unseen += tag in UNSEEN_TAGS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN_TAGS:
            self._push(tag, *(self.stack[-1][1:] if self.stack else ((), "other")))
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS:
            self.flush()
            self._close({"p"}, NO_PARAGRAPH_INSIDE | UNSEEN_TAGS)
            if tag in ENDS_OPEN:
                tags, within = ENDS_OPEN[tag]
                self._close(tags, within | UNSEEN_TAGS)
            if tag not in VOID_TAGS:
                self._push(*self._described(tag, dict(attrs)))
        elif tag in VOID_TAGS:
            self.parts.append(" " if tag == "br" else "")

    def _described(self, tag: str, attrs: dict[str, str | None]) -> tuple[str, tuple[str, ...], str]:
        parent, path, label = self.stack[-1] if self.stack else ("", (), "other")
        named = " ".join(filter(None, (attrs.get(a) for a in ("class", "id", "role", "aria-label"))))
        words = [w.lower() for w in _WORD.findall(named)]
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(
                r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style") or ""):
            words.append("hidden")
        new = [f"in {tag}", f"in {parent}>{tag}", *(f"named {w}" for w in words)]
        return tag, tuple(dict.fromkeys((*path, *new))), attrs.get(LABEL) or label

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN_TAGS:
            self._close({tag}, frozenset())
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.flush()
            self._close({tag}, SEALED_TAGS)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[tuple[str, tuple[str, ...], float, str]]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def text_features(text: str, linked: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    size = next((f"up to {n} words" for n in (2, 5, 10, 20, 50) if words <= n), "long")
    return (size, "linked" if linked > 0.5 else "partly linked" if linked else "not linked",
            "sentence" if text[-1] in ".!?:;…。" else "no sentence",
            "copyright" if "©" in text or "copyright" in text.lower() else "no copyright")


class BlockField:
    """Weights of the features, of label pairs and of the first label. Label 1 is main text."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray, first: np.ndarray):
        self.weights, self.moves, self.first = weights, moves.tolist(), first.tolist()
        self.of_path = cache(lambda features: sum(weights.get(f, 0.0) for f in features))

    def main_text(self, html: str) -> str:
        """The blocks of main text in page order, one per line."""
        blocks = leaf_blocks(html)
        if not blocks:
            return ""
        (stay0, to1), (to0, stay1) = self.moves
        other, main, came_from = self.first[0], self.first[1], []
        for i, (text, path, linked, _) in enumerate(blocks):
            if i:
                from_other = (other + stay0 >= main + to0, other + to1 > main + stay1)
                other, main = max(other + stay0, main + to0), max(other + to1, main + stay1)
                came_from.append(from_other)
            main += self.of_path(path) + self.of_path(text_features(text, linked))
        label, labels = int(main > other), []
        for from_other in reversed(came_from):
            labels.append(label)
            label = 0 if from_other[label] else 1
        labels.append(label)
        return "\n".join(b[0] for b, kept in zip(blocks, reversed(labels)) if kept)


def _log_add(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: list[str], steps: int = 300, penalty: float = 0.0002) -> BlockField:
    """Fit the field to pages whose elements carry labels, by gradient ascent on the likelihood of all labellings."""
    sequences = [s for s in map(leaf_blocks, pages) if s]
    features = [[(*path, *text_features(text, linked)) for text, path, linked, _ in s] for s in sequences]
    names = sorted({f for s in features for block in s for f in block})
    at = {f: i for i, f in enumerate(names)}
    longest, n = max(map(len, sequences)), len(sequences)
    y, real = np.zeros((longest, n), dtype=int), np.zeros((longest, n), dtype=bool)
    for j, s in enumerate(sequences):
        y[:len(s), j], real[:len(s), j] = [block[3] == "main" for block in s], True
    x = np.zeros((real.sum(), len(names)), dtype=np.float32)  # one row per block, in the order of ``real``
    for row, (t, j) in enumerate(np.argwhere(real)):
        x[row, [at[f] for f in features[j][t]]] = 1
    pair_real = real[1:] & real[:-1]
    goal = [y[real] @ x, np.zeros((2, 2)), np.bincount(y[0], minlength=2).astype(float)]
    np.add.at(goal[1], (y[:-1][pair_real], y[1:][pair_real]), 1)
    params = [np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        scores = np.zeros((longest, n, 2))
        scores[real, 1] = x @ params[0].astype(np.float32)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = params[2] + scores[0]
        for t in range(1, longest):
            moved = _log_add(ahead[t - 1][:, :, None] + params[1], 1) + scores[t]
            ahead[t] = np.where(real[t][:, None], moved, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            moved = _log_add(params[1] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(real[t + 1][:, None], moved, 0)
        total = _log_add(ahead[-1], 1)
        single = np.exp(ahead + behind - total[None, :, None]) * real[:, :, None]
        double = np.exp(ahead[:-1, :, :, None] + params[1] + (scores[1:] + behind[1:])[:, :, None, :]
                        - total[None, :, None, None]) * pair_real[:, :, None, None]
        seen = [single[real, 1].astype(np.float32) @ x, double.sum(axis=(0, 1)), single[0].sum(axis=0)]
        for i, param in enumerate(params):
            slope = (goal[i] - seen[i]) / n - penalty * param
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            params[i] = param + 0.1 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-6)
    return BlockField(dict(zip(names, params[0].tolist())), params[1], params[2])


def extract_text(pages: DataFrame, field: BlockField, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its html.

    Null and empty pages, and pages without main text, give an empty text.
    A column of ``pages`` that is called like the result is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, to)]
    parameters = field.weights, np.array(field.moves), np.array(field.first)
    whole = free_name(pages, "page_html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        main_text = BlockField(*parameters).main_text
        for batch in batches:
            for start, texts in text_slices(batch, whole):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(list(map(main_text, texts)), pa.string())],
                    names=[*part.schema.names[:-1], to])

    rows = pages.select(*kept, F.col(html).alias(whole))
    return rows.mapInArrow(extract, rows.drop(whole).schema.add(to, "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_text(pages, train(labelled_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
