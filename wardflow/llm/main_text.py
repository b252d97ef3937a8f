"""Main text of web pages by gradient-boosted trees over the nodes of their document trees.

Every node is described by its subtree's text, links and density, its tag, its attribute names
and those above it, its depth and its siblings. Boosted trees give each node its odds of being
main text. A node is then kept whole, dropped whole or left to its children, whichever makes
the subtree's choices most likely, so no kept node stands in a dropped one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.practice_pages import practice_page

PRACTICE_PAGES = 700
ROUNDS = 60
DEPTH = 4
BINS = 32
# What it costs to leave a node to its children, in log-odds.
SPLIT_COST = 1.0

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head script style noscript template svg iframe object select title".split())
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr button input".split())
# An opening tag ends the open elements listed with it, up to the nearest of the barriers.
_ENDS_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_TAGS = "p h1 h2 h3 li ul a div article main section nav header footer aside form table td b button body".split()
_NAME = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """The nodes of a page in their order: parents, tags, attribute names and text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.main = [-1], ["html"], [()], [None]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        # Where in ``open`` the elements of each tag stand, so that deep pages need no search.
        self.places: dict[str, list[int]] = {}
        self.feed(html)
        self.close()

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _end(self, tags: set[str], barriers: set[str] = frozenset()) -> None:
        at = self._innermost(tags)
        if at and at > self._innermost(barriers):
            for node in self.open[at:]:
                self.places[self.tags[node]].pop()
            del self.open[at:]

    def _leave_head(self) -> None:
        """End a head without an end tag: what comes next can't stand in it."""
        if self.tags[self.open[-1]] == "head":
            self._end({"head"})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") and tag in self.tags:
            return
        if tag == "body":
            self._end({"head"}, {"template"})
        elif tag not in _IN_HEAD:
            self._leave_head()
        if tag in _ENDS_PARAGRAPH:
            self._end({"p"}, {"td", "th", "table", "button"})
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        values = dict(attrs)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.names.append(tuple(_NAME.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())))
        self.main.append(values.get("data-main"))
        node = len(self.tags) - 1
        if tag in _VOID:
            self.pieces.append((node, " "))
        else:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        self.pieces.append((self.open[-1], data))


def _name_sides(trees: list[PageTree], labels: list[np.ndarray]) -> dict[str, float]:
    """For each attribute name, how much likelier it is on main nodes than on others."""
    seen: dict[str, list[int]] = {}
    for tree, own in zip(trees, labels):
        for names, label in zip(tree.names, own):
            for name in set(names):
                seen.setdefault(name, [1, 1])[int(label)] += 1
    return {name: float(np.log(yes / no)) for name, (no, yes) in seen.items() if yes + no > 6}


def node_features(tree: PageTree, sides: dict[str, float]) -> np.ndarray:
    """One row for each node of a page."""
    parents, tags = tree.parents, tree.tags
    count = len(parents)
    text, linked, stops, nodes, blocks = (np.zeros(count) for _ in range(5))
    hidden, in_link, depth = [False] * count, [False] * count, [0] * count
    name, above, below, semantic = np.zeros(count), np.zeros(count), np.zeros(count), np.zeros(count)
    place, same = np.zeros(count), np.zeros(count)
    children, kinds = [0] * count, {}
    for i in range(count):
        up = parents[i]
        own = [sides.get(n, 0.0) for n in tree.names[i]]
        name[i] = max(own, key=abs) if own else 0.0
        side = 1.0 if tags[i] in ("article", "main") else -1.0 if tags[i] in ("nav", "footer", "aside", "form", "header") else 0.0
        if up >= 0:
            depth[i] = depth[up] + 1
            hidden[i] = hidden[up] or tags[i] in _HIDDEN
            in_link[i] = in_link[up] or tags[i] == "a"
            above[i] = name[up] if name[up] else above[up]
            semantic[i] = side or semantic[up]
            place[i] = children[up]
            children[up] += 1
            kinds[up, tags[i]] = kinds.get((up, tags[i]), 0) + 1
        nodes[i], blocks[i] = 1, tags[i] not in _INLINE
    for i, piece in tree.pieces:
        if not hidden[i]:
            size = len(piece) - piece.count(" ")
            text[i] += size
            linked[i] += size * in_link[i]
            stops[i] += piece.count(".") + piece.count(",")
    for i in range(count - 1, 0, -1):
        for sums in (text, linked, stops, nodes, blocks):
            sums[parents[i]] += sums[i]
        below[parents[i]] += name[i]
        same[i] = kinds[parents[i], tags[i]]
    up = np.maximum(parents, 0)
    siblings = np.array(children)[up]
    known = np.array([_TAGS.index(t) if t in _TAGS else -1 for t in tags])
    whole = max(text[0], 1)
    columns = [np.log1p(text), linked / np.maximum(text, 1), stops / np.maximum(text, 1), text / nodes, text / np.maximum(blocks, 1),
               np.log1p(nodes), depth, text / whole, text / np.maximum(text[up], 1), linked[up] / np.maximum(text[up], 1), np.log1p(text[up]),
               text[up] / np.maximum(nodes[up], 1), name, above, below / nodes, semantic, children, siblings, same, place / np.maximum(siblings, 1),
               np.arange(count) / count, known[up], *(known == k for k in range(len(_TAGS)))]
    return np.stack([np.asarray(c, np.float32) for c in columns], 1)


@dataclass
class BoostedTrees:
    """Trees of fixed depth: a feature and a cut for each inner node, a value for each leaf."""
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    start: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, cuts, values in zip(self.features, self.cuts, self.values):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, features[at]] > cuts[at])
            total += values[at - (2 ** DEPTH - 1)]
        return total


def boosted_trees(x: np.ndarray, y: np.ndarray, rate: float = 0.2) -> BoostedTrees:
    """Fit trees one after another to the slopes of the cross-entropy, with cuts at quantiles."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    odds, inner = np.full(len(y), start), 2 ** DEPTH - 1
    features, cuts, values = np.zeros((ROUNDS, inner), np.int64), np.full((ROUNDS, inner), np.inf), np.zeros((ROUNDS, inner + 1))
    for turn in range(ROUNDS):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for feature, own in enumerate(binned):
                if not len(edges[feature]):
                    continue
                cell = (at - first) * BINS + own
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                gain = gain[:, :len(edges[feature])]
                top = gain.argmax(1)
                for node in np.flatnonzero(gain[np.arange(width), top] > best):
                    best[node] = gain[node, top[node]]
                    features[turn, first + node], cuts[turn, first + node] = feature, edges[feature][top[node]]
            at = 2 * at + 1 + (x[np.arange(len(y)), features[turn][at]] > cuts[turn][at])
        leaf = at - inner
        values[turn] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        odds += values[turn][leaf]
    return BoostedTrees(features, cuts, values, start)


def kept_nodes(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """Which nodes are kept when every node is kept whole, dropped whole or left to its children."""
    count = len(parents)
    chance = 1 / (1 + np.exp(-np.clip(odds, -8, 8)))
    keep, drop, split = np.log(chance), np.log(1 - chance), np.full(count, -SPLIT_COST)
    for i in range(count - 1, 0, -1):
        up = parents[i]
        keep[up] += keep[i]
        drop[up] += drop[i]
        split[up] += max(keep[i], drop[i], split[i])
    choice = np.zeros(count, bool)
    fixed = np.zeros(count, bool)
    for i in range(count):
        if i and fixed[parents[i]]:
            fixed[i], choice[i] = True, choice[parents[i]]
        else:
            fixed[i] = max(keep[i], drop[i]) >= split[i]
            # Text that stands directly in a node left to its children goes by the node's own odds.
            choice[i] = keep[i] >= drop[i] if fixed[i] else odds[i] > 0
    return choice


def text_of(tree: PageTree, kept: np.ndarray) -> str:
    """The text of kept nodes: one paragraph for each block, with single spaces, blank lines between."""
    block, hidden = [0] * len(tree.parents), [False] * len(tree.parents)
    for i, up in enumerate(tree.parents):
        hidden[i] = tree.tags[i] in _HIDDEN or (i > 0 and hidden[up])
        block[i] = block[up] if i and tree.tags[i] in _INLINE else i
    blocks: list[tuple[int, list[str]]] = []
    for node, piece in tree.pieces:
        if kept[node] and not hidden[node]:
            if not blocks or blocks[-1][0] != block[node]:
                blocks.append((block[node], []))
            blocks[-1][1].append(piece)
    joined = (" ".join("".join(pieces).split()) for _, pieces in blocks)
    return "\n\n".join(b for b in joined if b)


@dataclass
class TextExtractor:
    sides: dict[str, float]
    trees: BoostedTrees

    def texts(self, pages: list[str | None]) -> list[str]:
        found = []
        for at in range(0, len(pages), 64):
            parsed = [PageTree(p or "") for p in pages[at:at + 64]]
            odds = self.trees.odds(np.concatenate([node_features(t, self.sides) for t in parsed]))
            ends = np.cumsum([len(t.parents) for t in parsed])
            found += [text_of(t, kept_nodes(t.parents, own)) for t, own in zip(parsed, np.split(odds, ends[:-1]))]
        return found


def known_labels(tree: PageTree) -> np.ndarray:
    """Whether each node of a practice page is main text."""
    labels = np.zeros(len(tree.parents), bool)
    for i, (up, own) in enumerate(zip(tree.parents, tree.main)):
        labels[i] = own == "1" if own is not None else i > 0 and labels[up]
    return labels


@cache
def text_extractor(pages: int = PRACTICE_PAGES, seed: int = 11) -> TextExtractor:
    """Fit the extractor on practice pages."""
    draw = np.random.default_rng(seed)
    trees = [PageTree(practice_page(draw)) for _ in range(pages)]
    labels = [known_labels(t) for t in trees]
    # The names' sides come from one half and the boosted trees from the other, as for new pages.
    half = len(trees) // 2
    sides = _name_sides(trees[:half], labels[:half])
    features = np.concatenate([node_features(t, sides) for t in trees[half:]])
    return TextExtractor(sides, boosted_trees(features, np.concatenate(labels[half:]).astype(float)))


def main_text(extractor: TextExtractor) -> Callable[[Column | str], Column]:
    """A column function from a whole page's html to its main text; empty for null pages and those without any."""

    @F.pandas_udf("string")
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield pd.Series(extractor.texts(part.tolist()), dtype=object)

    return extracted
