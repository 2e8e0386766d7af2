"""Main text of web pages by a recurrent labeller of their text blocks."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 200  # pages whose texts fill the training layouts
TRAINING_PAGES = 900
BUCKETS, WIDTH, HIDDEN = 4096, 12, 16  # hashed features, their vectors, and the state of each direction

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head noscript script style template title".split())
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
              "option": {"option"}}
_SCOPES = frozenset("article aside body div footer form header main nav section table td ul ol".split())


@dataclass
class Leaf:
    """A run of text between block borders: distinct words on its tag path, its text, and how much of it is links."""

    path: list[str]
    text: str
    linked: float


class _Leaves(HTMLParser):
    """Splits a page into leaves, whatever tags it leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.leaves: list[Leaf] = []
        self.open: list[tuple[str, list[str]]] = []
        self.path: Counter[str] = Counter()  # words of all open elements, however deep
        self.text: list[str] = []
        self.linked = 0

    def border(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.leaves.append(Leaf(list(self.path), text, self.linked / len(text)))
        self.text, self.linked = [], 0

    def close_from(self, k: int) -> None:
        """Close the open elements from the ``k``-th on."""
        for _, words in self.open[k:]:
            for word in words:
                self.path[word] -= 1
                if not self.path[word]:
                    del self.path[word]
        del self.open[k:]

    def close_head(self, tag: str) -> None:
        """Close a head without an end tag where ``tag``, or text if it is empty, can't stand in it."""
        tags = [name for name, _ in self.open[:4]] if tag == "body" else [name for name, _ in self.open[-1:]]
        if "head" in tags and tag not in _IN_HEAD:
            self.close_from(next(k for k, (name, _) in enumerate(self.open) if name == "head"))

    def close_open(self, tags: set[str] | frozenset[str]) -> None:
        """Close the nearest of ``tags``, unless a container stands in between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                self.close_from(k)
                return
            if self.open[k][0] in _SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.close_head(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in _BLOCKS:
            self.border()
            self.close_open(_CLOSED_BY.get(tag, {"p"}))
        if tag not in _EMPTY:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, [tag, *("." + w for w in re.split(r"[^a-z]+", named) if w)]))
            self.path.update(self.open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.border()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.close_head("")
        if not any(tag in _HIDDEN for tag, _ in self.open):
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def leaves(html: str) -> list[Leaf]:
    """The text blocks of a page in order, character references decoded and white space joined."""
    parser = _Leaves()
    parser.feed(html)
    parser.close()
    parser.border()
    return parser.leaves


def _features(pages: list[list[Leaf]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed path and word features of all blocks, each with its block, and a few measures per block."""
    buckets, owners, measures = [], [], []
    for page in pages:
        for leaf in page:
            k = len(measures)
            path = {crc32(w.encode()) % BUCKETS for w in leaf.path}
            words = {BUCKETS + crc32(w.encode()) % BUCKETS for w in leaf.text.lower().split()}
            buckets.extend([*path, *words])
            owners.extend([k] * (len(path) + len(words)))
            measures.append([min(np.log1p(len(leaf.text)) / 6, 2.0), leaf.linked, leaf.text.count(".") / (1 + len(leaf.text) / 50), 1.0])
    return np.array(buckets, np.int64), np.array(owners, np.int64), np.array(measures, float).reshape(-1, 4)


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page that tells main text from the rest."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        n_in = 2 * WIDTH + 4
        self.weights = {"vectors": draw.normal(0, 0.1, (2 * BUCKETS, WIDTH)), "out": draw.normal(0, 0.1, 2 * HIDDEN + n_in + 1)}
        for way in ("ahead", "back"):
            self.weights[way] = draw.normal(0, 0.2, (n_in + HIDDEN + 1, 4 * HIDDEN))
            self.weights[way][-1, HIDDEN:2 * HIDDEN] = 1.0  # remember at first

    def _inputs(self, pages: list[list[Leaf]]) -> tuple[np.ndarray, tuple]:
        """Per block the mean vectors of its path and of its words, and its measures."""
        buckets, owners, measures = _features(pages)
        slot = owners * 2 + (buckets >= BUCKETS)
        count = np.maximum(np.bincount(slot, minlength=2 * len(measures)), 1)
        sums = np.stack([np.bincount(slot, self.weights["vectors"][buckets, j], 2 * len(measures)) for j in range(WIDTH)], 1)
        return np.hstack([(sums / count[:, None]).reshape(len(measures), 2 * WIDTH), measures]), (buckets, slot, count)

    @staticmethod
    def _grid(pages: list[list[Leaf]]) -> np.ndarray:
        """Block numbers by step and page; -1 where a page has ended."""
        grid = np.full((max(map(len, pages)), len(pages)), -1)
        at = 0
        for k, page in enumerate(pages):
            grid[:len(page), k] = np.arange(at, at + len(page))
            at += len(page)
        return grid

    def _run(self, x: np.ndarray, grid: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for each block, and what the backward pass needs."""
        weights, n = self.weights[way], grid.shape[1]
        h, c = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
        states, steps = np.zeros((len(x), HIDDEN)), []
        for t in range(len(grid)) if way == "ahead" else range(len(grid) - 1, -1, -1):
            live = grid[t] >= 0
            blocks = grid[t][live]
            row = np.hstack([x[blocks], h[live], np.ones((len(blocks), 1))])
            z = row @ weights
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g, before = np.tanh(z[:, 3 * HIDDEN:]), c[live]
            now = f * before + i * g
            squashed = np.tanh(now)
            c[live], h[live] = now, o * squashed
            states[blocks] = h[live]
            steps.append((live, blocks, row, i, f, o, g, before, squashed))
        return states, steps

    def scores(self, pages: list[list[Leaf]]) -> np.ndarray:
        """The probability of each block, page after page, to be main text."""
        if not any(pages):
            return np.zeros(0)
        x, _ = self._inputs(pages)
        grid = self._grid(pages)
        seen = np.hstack([self._run(x, grid, "ahead")[0], self._run(x, grid, "back")[0], x, np.ones((len(x), 1))])
        return 1 / (1 + np.exp(-np.clip(seen @ self.weights["out"], -30, 30)))

    def gradients(self, pages: list[list[Leaf]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross-entropy by backpropagation through the blocks."""
        x, (buckets, slot, count) = self._inputs(pages)
        grid = self._grid(pages)
        runs = {way: self._run(x, grid, way) for way in ("ahead", "back")}
        seen = np.hstack([runs["ahead"][0], runs["back"][0], x, np.ones((len(x), 1))])
        error = (1 / (1 + np.exp(-np.clip(seen @ self.weights["out"], -30, 30))) - labels) / len(labels)
        found = {"out": seen.T @ error}
        spread = error[:, None] * self.weights["out"]
        dx = spread[:, 2 * HIDDEN:-1].copy()
        for k, way in enumerate(("ahead", "back")):
            own = spread[:, k * HIDDEN:(k + 1) * HIDDEN]
            weights, total = self.weights[way], np.zeros_like(self.weights[way])
            dh, dc = np.zeros((grid.shape[1], HIDDEN)), np.zeros((grid.shape[1], HIDDEN))
            for live, blocks, row, i, f, o, g, before, squashed in reversed(runs[way][1]):
                d = dh[live] + own[blocks]
                cell = dc[live] + d * o * (1 - squashed**2)
                dz = np.hstack([cell * g * i * (1 - i), cell * before * f * (1 - f), d * squashed * o * (1 - o), cell * i * (1 - g**2)])
                total += row.T @ dz
                back = dz @ weights.T
                dx[blocks] += back[:, :x.shape[1]]
                dh[live], dc[live] = back[:, x.shape[1]:-1], cell * f
            found[way] = total
        vectors = dx[:, :2 * WIDTH].reshape(-1, WIDTH) / count[:, None]
        found["vectors"] = np.stack([np.bincount(buckets, vectors[slot, j], 2 * BUCKETS) for j in range(WIDTH)], 1)
        return found

    def fit(self, pages: list[list[Leaf]], labels: list[list[int]], rounds: int = 8, batch: int = 24, rate: float = 0.02) -> None:
        """Adam steps over shuffled pages."""
        draw, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(rounds):
            order = draw.permutation(len(pages))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                found = self.gradients([pages[k] for k in chosen], np.concatenate([labels[k] for k in chosen]).astype(float))
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


# Containers that training layouts are made of: tag and class names.
_MAIN = ["article", "article", "article", "main", "section story", "div content", "div post body", "div article text", "div entry content", "td text"]
_ASIDE = ["nav", "nav", "div menu", "ul breadcrumb", "header", "div site header", "footer", "footer", "div footer", "aside", "div sidebar",
          "div ad", "div ad", "div advert banner", "div sponsored", "div cookie notice", "div notice", "div alert", "form", "form newsletter",
          "div comments", "section comment list", "div comment", "div related", "div share social"]
# Elements that say nothing about their text, nested in any of these.
_NEUTRAL = ["div", "div", "div", "div wrapper", "div inner", "div row", "section"]


def layout(texts: list[str], draw: random.Random) -> tuple[list[Leaf], list[int]]:
    """A page in a random layout, filled with ``texts``, and which of its blocks are main text."""
    out: list[str] = []
    labels: list[int] = []

    def element(kind: str, inner: Callable[[], None]) -> None:
        depth = draw.randint(1, 14) if draw.random() < 0.3 else 0
        nested = [k.split() for k in [kind, *(draw.choice(_NEUTRAL) for _ in range(depth))]]
        out.extend(f'<{tag} class="{"-".join(names)}">' if names else f"<{tag}>" for tag, *names in nested)
        inner()
        out.extend(f"</{tag}>" for tag, *_ in reversed(nested))

    def blocks(n: int, label: int, tags: list[str]) -> None:
        for _ in range(n):
            text = draw.choice(texts)
            if label == 0 and draw.random() < 0.7 or draw.random() < 0.15:
                text = " ".join(text.split()[:draw.randint(1, 8)])
            tag, link = draw.choice(tags), label == 0 and draw.random() < 0.5
            text = text.replace("&", "&amp;").replace("<", "&lt;") or "x"
            out.append(f"<{tag}>" + (f"<a>{text}</a>" if link else draw.choice([text, text, f"<b>{text}</b>"])) + f"</{tag}>")
            labels.append(label)

    def beside() -> None:
        element(draw.choice(_ASIDE), lambda: blocks(draw.randint(1, 6), 0, ["li", "p", "div", "h3"]))

    def article() -> None:
        blocks(1, 1, ["h1", "h2", "p"])
        for _ in range(draw.randint(1, 4)):
            blocks(draw.randint(1, 6), 1, ["p", "p", "p", "div", "li", "h2", "blockquote", "pre"])
            if draw.random() < 0.2:
                beside()

    for _ in range(draw.randint(0, 4)):
        beside()
    if draw.random() < 0.95:
        element(draw.choice(_MAIN), article)
    for _ in range(draw.randint(0, 4)):
        beside()
    return leaves("<html><body>" + "".join(out)), labels


def fit_labeller(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Train a labeller on random layouts filled with texts of at most ``sample_pages`` pages."""
    rows = pages.select(html_col).dropna().limit(sample_pages).collect()
    texts = sorted({leaf.text for row in rows for leaf in leaves(row[0])}) or ["A line of text."]
    draw = random.Random(3)
    made = [layout(texts, draw) for _ in range(TRAINING_PAGES)]
    made = [(page, labels) for page, labels in made if page and len(page) == len(labels)]
    labeller = BlockLabeller()
    labeller.fit([page for page, _ in made], [labels for _, labels in made])
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the blocks that the labeller takes for main text, one a line.

    Character references are decoded and white space within a block becomes
    one space; scripts, styles and the page's head never count as text.  NULL
    and empty pages, and pages without main text, give an empty string.  An
    existing column ``main_text`` is replaced.
    """

    def run(html: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(html), 256):
            found = [leaves(h or "") for h in html[at:at + 256].to_pylist()]
            scores, k = labeller.scores(found), 0
            for page in found:
                out.append("\n".join(leaf.text for leaf, p in zip(page, scores[k:k + len(page)]) if p >= 0.5))
                k += len(page)
        return pa.array(out, pa.string())

    return pages.withColumn("main_text", F.arrow_udf(run, "string")(F.col(html_col)))
