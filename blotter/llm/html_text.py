"""Main text of web pages by a recurrent labeller of their blocks.

A page becomes the sequence of its text blocks. Each block is a vector of the
tags around it (names, classes and ids), its hashed words and a few measures. A
bidirectional LSTM reads the whole sequence, so what stands before and after a
block helps to tell article text from menus, notices and comments.

The network is small and is trained anew in a few seconds, on page layouts that are
made up from the forms in which sites mark their parts, filled with text of the
given pages. There the label of every block is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages whose text fills the training layouts, and layouts made.
FIT_PAGES = 200
FIT_LAYOUTS = 1_500

PATH_SIZE, WORD_SIZE, MEASURES = 128, 32, 5
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 16

#: Elements whose content is never shown as text.
_HIDDEN = "script|style|noscript|template|iframe|textarea|select"
#: Drawings and the notes of formulas are hidden too, but a self-closed tag of theirs
#: is empty, and text elements end a drawing that is not closed.
_ENDS_DRAWING = "blockquote|body|br|center|dd|div|dl|dt|h[1-6]|hr|img|li|ol|p|pre|span|table|ul"
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+(?<!/)>"""
_FOREIGN = (
    rf"<svg\b{_ATTRIBUTES}.*?(?:</svg\s*>|(?=</?(?:{_ENDS_DRAWING})[\s/>])|\Z)"
    rf"|<annotation\b{_ATTRIBUTES}.*?(?:</annotation\b[^>]*>|(?=</math\b)|\Z)"
)
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|{_FOREIGN}|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*+>)",
    re.S | re.I,
)
#: Elements that stand inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup svg time tt u var wbr object "
    "math menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup "
    "msup mtable mtd mtext mtr munder munderover semantics".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME = re.compile(r"[a-z]+")

Block = tuple[str, tuple[str, ...]]


def page_blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, each with the elements around it.

    A block ends where any element that is not part of a line starts or ends.
    Character references are decoded, and white space becomes single spaces.
    """
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            names = tuple(n for _, n in path)
            blocks.append((text, (*names, "a") if linked * 2 > len(text) else names))
        parts.clear()
        linked = 0

    page, at = page or "", 0
    for found in _MARKUP.finditer(page):
        if at < found.start():
            parts.append(text := page[at : found.start()])
            if path and path[-1][0] == "a":
                linked += len(text)
        at = found.end()
        if not (name := found[3]):
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            close()
        if found[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
        elif name not in _EMPTY:
            if name in _SELF_CLOSING:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == name:
                        del path[i:]
                        break
                    if path[i][0] not in _INLINE:
                        break
            if name not in _INLINE or name == "a":
                names = " ".join(_NAME.findall(" ".join(_NAMES.findall(found[4])).lower()))
                path.append((name, f"{name} {names}" if names else name))
    parts.append(page[at:])
    close()
    return blocks


def _bucket(text: str, size: int) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % size


class BlockVectors:
    """Input vectors of blocks; remembers the elements and words it has seen."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}
        self.words: dict[str, int] = {}

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        found = self.paths.get(names)
        if found is None:
            if len(self.paths) > 50_000:
                self.paths.clear()
            found = np.zeros(PATH_SIZE, np.float32)
            for element in names:
                tag, *others = element.split()
                found[_bucket(f"<{tag}", PATH_SIZE)] = 1
                for other in others:
                    found[_bucket(f".{other}", PATH_SIZE)] = 1
            if names:
                found[_bucket(f"last {names[-1].split()[0]}", PATH_SIZE)] += 1
            self.paths[names] = found
        return found

    def of(self, blocks: list[Block]) -> np.ndarray:
        rows = np.zeros((len(blocks), INPUTS), np.float32)
        if len(self.words) > 500_000:
            self.words.clear()
        known = self.words
        for i, (text, names) in enumerate(blocks):
            rows[i, :PATH_SIZE] = self.path(names)
            words = text.split()
            for word in words:
                if word not in known:
                    known[word] = _bucket(word.lower(), WORD_SIZE)
            buckets = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            rows[i, PATH_SIZE:-MEASURES] = np.bincount(buckets, minlength=WORD_SIZE) / len(words)
            rows[i, -MEASURES:] = (
                np.log1p(len(words)) / 4, text[-1] in ".!?:\"", len(text) / len(words) / 10,
                i / len(blocks), 1,
            )
        return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Bidirectional LSTM with one output; arrays for each of the two directions."""

    inputs: list[np.ndarray]
    states: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def fresh(cls, draw: np.random.Generator) -> BlockLabeller:
        def some(*shape: int) -> np.ndarray:
            return draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        return cls([some(INPUTS, 4 * HIDDEN) for _ in "<>"], [some(HIDDEN, 4 * HIDDEN) for _ in "<>"],
                   some(2 * HIDDEN + 1, 1)[:, 0])

    def _pass(self, x: np.ndarray, side: int):
        """Hidden states along x (time, page, input), and what training needs."""
        steps, pages, _ = x.shape
        gates_in = x @ self.inputs[side]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        hidden, memory = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            gates = gates_in[t] + h @ self.states[side]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            g, before, h_before = np.tanh(gates[:, 3 * HIDDEN :]), c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            hidden[t] = h
            memory.append((i, f, o, g, before, c, h_before))
        return hidden, memory

    def scores(self, x: np.ndarray, lengths: np.ndarray):
        """Probability that each block (page, time) is main text."""
        pages, steps, _ = x.shape
        back = lengths[:, None] - 1 - np.arange(steps)
        back = np.where(back < 0, np.arange(steps), back)  # reverses each page, not its padding
        rows = np.arange(pages)[:, None]
        sides = [self._pass(v.transpose(1, 0, 2), k) for k, v in enumerate((x, x[rows, back]))]
        ahead, behind = (s[0].transpose(1, 0, 2) for s in sides)
        joined = np.concatenate([ahead, behind[rows, back], np.ones((pages, steps, 1), np.float32)], 2)
        return _sigmoid(joined @ self.output), (joined, back, rows, sides)

    def gradients(self, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        found, (joined, back, rows, sides) = self.scores(x, lengths)
        real = np.arange(x.shape[1]) < lengths[:, None]
        error = ((found - wanted) * real / real.sum()).astype(np.float32)
        out = np.einsum("pt,pth->h", error, joined)
        to_hidden = error[:, :, None] * self.output[:-1]
        parts = [to_hidden[:, :, :HIDDEN], to_hidden[:, :, HIDDEN:][rows, back]]
        grads: list[list[np.ndarray]] = [[], []]
        for side, (view, part) in enumerate(zip((x, x[rows, back]), parts, strict=True)):
            memory, change = sides[side][1], part.transpose(1, 0, 2)
            into, state = np.zeros_like(self.inputs[side]), np.zeros_like(self.states[side])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t in range(x.shape[1] - 1, -1, -1):
                i, f, o, g, before, c, h_before = memory[t]
                dh = dh + change[t]
                tanh = np.tanh(c)
                dc = dc + dh * o * (1 - tanh * tanh)
                gates = np.hstack([
                    dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g * g)
                ])
                into += view[:, t].T @ gates
                state += h_before.T @ gates
                dh, dc = gates @ self.states[side].T, dc * f
            grads[0].append(into)
            grads[1].append(state)
        return [*grads[0], *grads[1], out]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), max(1, lengths.max()), INPUTS), np.float32)
    for row, page in zip(x, pages, strict=True):
        row[: len(page)] = page
    return x, lengths


#: How sites mark the article, and everything else, by element and class or id.
ARTICLE_MARKS = (
    "article", "main", "div content", "div post body", "div entry content", "section story", "div article text",
    "div main", "div page content", "article post", "div story body", "div", "section", "td content",
)
OTHER_MARKS = (
    "nav", "div menu", "ul nav", "div navbar", "header", "div header", "div masthead", "footer", "div footer",
    "div copyright", "aside", "div sidebar", "div widget", "div ad", "div ads", "div advert", "div banner",
    "div sponsored", "div promo", "div cookie notice", "div notice", "div consent", "div alert", "form", "form search",
    "form newsletter", "div subscribe", "section comments", "div comments", "div comment", "ol comment list",
    "div related", "div share", "div social", "div breadcrumbs", "div login", "div popup", "div tags",
)
_TEXT_TAGS = ("p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "td", "pre", "")


def example_layout(texts: list[str], draw: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A made-up page of the given texts, and whether each block is main text."""
    def text(long: bool) -> str:
        words = texts[draw.integers(len(texts))].split()
        size = int(draw.integers(1, 120 if long else 25)) if long or draw.random() < 0.5 else int(draw.integers(1, 4))
        return " ".join(words[:size])

    def part(mark: str, around: tuple[str, ...], main: int) -> None:
        links = not main and draw.random() < 0.4
        for _ in range(int(draw.integers(1, 9 if main or links else 4))):
            tag = _TEXT_TAGS[draw.integers(len(_TEXT_TAGS))]
            names = (*around, mark, *(("ul", "li", "a") if links else ("ul", "li") if tag == "li" else (tag,) if tag else ()))
            blocks.append((text(bool(main) or draw.random() < 0.3), names))
            labels.append(main)

    blocks: list[Block] = [(text(False), ("html", "head", "title"))]
    labels = [0]
    body = ("html", "body", *(("div wrapper",) if draw.random() < 0.3 else ()))
    others = list(draw.choice(OTHER_MARKS, draw.integers(1, 7)))
    article = str(draw.choice(ARTICLE_MARKS))
    before = int(draw.integers(0, len(others) + 1))
    for mark in others[:before]:
        part(str(mark), body, 0)
    for _ in range(int(draw.integers(1, 4))):
        part(article, body, 1)
        if draw.random() < 0.3:  # something else inside the article
            part(str(draw.choice(OTHER_MARKS)), (*body, article), 0)
    for mark in others[before:]:
        part(str(mark), body, 0)
    return blocks, labels


def fit_labeller(texts: list[str], layouts: int = FIT_LAYOUTS, rounds: int = 5, seed: int = 3) -> BlockLabeller:
    """Train on made-up layouts filled with ``texts``, by Adam."""
    draw = np.random.default_rng(seed)
    texts = [t for t in texts if t.strip()] or ["text of a page"]
    vectors = BlockVectors()
    made = [example_layout(texts, draw) for _ in range(layouts)]
    rows = [(vectors.of(blocks), np.array(labels)) for blocks, labels in made]
    rows.sort(key=lambda r: len(r[0]))
    model = BlockLabeller.fresh(draw)
    weights = [*model.inputs, *model.states, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    groups = [rows[i : i + 32] for i in range(0, len(rows), 32)]
    step = 0
    for _ in range(rounds):
        for k in draw.permutation(len(groups)):
            x, lengths = _padded([r[0] for r in groups[k]])
            wanted = np.zeros(x.shape[:2], np.float32)
            for row, (_, labels) in zip(wanted, groups[k], strict=True):
                row[: len(labels)] = labels
            step += 1
            for w, g, m, v in zip(weights, model.gradients(x, lengths, wanted), mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller, vectors: BlockVectors) -> list[str]:
    """Main text of each page, its blocks joined by one space."""
    blocks = [page_blocks(p) for p in pages]
    found = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    start = 0
    while start < len(order):
        # Pages of similar length together, fewer of them the longer they are.
        count = max(1, min(256, 16_384 // len(blocks[order[start]])))
        group = order[start : start + count]
        while len(group) > 1 and len(group) * len(blocks[group[-1]]) > 32_768:
            group = group[: len(group) // 2]
        start += len(group)
        x, lengths = _padded([vectors.of(blocks[i]) for i in group])
        scores, _ = model.scores(x, lengths)
        for i, row in zip(group, scores, strict=True):
            found[i] = " ".join(text for (text, _), s in zip(blocks[i], row, strict=False) if s >= 0.5)
    return found


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by ``text`` and ``n_chars``.

    A NULL page is an empty one; a page without main text has the empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    source = pages.select(*kept, F.col(html_col).alias("_html"))
    schema = source.drop("_html").schema.add("text", "string").add("n_chars", "long")
    shared = pages.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = BlockVectors()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = main_texts(rows.column(rows.num_columns - 1).to_pylist(), shared.value, vectors)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(texts, pa.string()), sizes], names=schema.names
                )

    return source.mapInArrow(run, schema)


def fit_from_pages(pages: DataFrame, html_col: str = "html", rows: int = FIT_PAGES) -> BlockLabeller:
    """Train on layouts filled with the text of at most ``rows`` of the pages, those with
    the smallest hashes, so that every run learns from the same ones."""
    known = pages.select(html_col).where(F.col(html_col).isNotNull())
    taken = known.orderBy(F.xxhash64(html_col), html_col).limit(rows).collect()
    return fit_labeller(sorted(text for r in taken for text, _ in page_blocks(r[0])))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, fit_from_pages(pages))
