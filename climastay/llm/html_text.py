"""Main text of web pages, chosen by a recurrent labeller that reads a page's blocks in order.

Each block becomes a vector of its tag path, its hashed words and a few measures.  A
bidirectional LSTM reads the vectors of a page from both ends, so each block is judged in the
context of the whole page.  The model is trained on practice pages: paragraphs of given pages
that are set between menus, notices, forms, comments and other surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import small_batches, text_or_empty
from climastay.llm.html_blocks import Block, read_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
# Longer names count by their first letters too, so that "commentlist" resembles "comments".
STEM = 7
INPUTS = PATH_SIZE + WORD_SIZE + 4
# Pages that give the paragraphs of practice pages, and practice pages, at most.
SAMPLE_PAGES, PRACTICE_PAGES = 200, 400
# Cells (pages times blocks of the longest) that are labelled in one go.
CELLS = 20_000

# Surroundings of practice pages; # stands for the text, $ for a name that says nothing.
MAIN = ("<article>#</article>", "<main>#</main>", "<main><article>#</article></main>", "<div class=content>#</div>",
        "<div id=main><div class=post>#</div></div>", "<section class=article-body>#</section>",
        "<div class=entry-content>#</div>", "<body>#", "<article><div class=$>#</div></article>",
        "<main><div class=$><div class=$>#</div></div></main>")
BEFORE = ("<nav><ul><li><a href=/>#</a></li><li><a href=/>#</a></li><li><a href=/>#</a></li></ul></nav>",
          "<header><div class=logo>#</div></header>", "<div class=menu><a href=/>#</a></div>", "<div class=ad>#</div>",
          "<div class=cookie-notice><p>#</p><button>#</button></div>", "<div class=breadcrumb><a href=/>#</a></div>",
          "<div class=banner><p>#</p></div>", "<form class=search><label>#</label><button>#</button></form>")
WITHIN = ("<div class=ad>#</div>", "<aside><p>#</p></aside>", "<div class=newsletter><form><label>#</label></form></div>",
          "<div class=related><ul><li><a href=/>#</a></li></ul></div>", "<div class=share><a href=/>#</a></div>")
AFTER = ("<footer>#</footer>", "<aside class=sidebar><h3>#</h3><p>#</p></aside>",
         "<div class=footer><p>#</p></div>", "<div class=sponsored><p>#</p></div>",
         "<form><label>#</label><select><option>#</option></select><button>#</button></form>",
         "<div class=sidebar><ul><li><a href=/>#</a></li></ul></div>")
# Parts of an article beside its paragraphs, and what holds reader comments.
PARTS = ("<ul>*</ul>", "<ol>*</ol>", "<table>*</table>", "<table><thead><tr><th>#</th><th>#</th></tr></thead><tbody>*</tbody></table>",
         "<dl><dt>#</dt><dd>#</dd></dl>", "<figure><figcaption>#</figcaption></figure>", "<section><h3>#</h3><p>#</p></section>")
ITEMS = {"l": ("<li>#</li>", "<li><a href=/>#</a></li>", "<li><p>#</p></li>", "<li><a href=/>#</a> #</li>"),
         "t": ("<tr><td>#</td><td>#</td></tr>", "<tr><th>#</th><td>#</td><td>#</td></tr>", "<tr><td><a href=/>#</a></td><td>#</td></tr>")}
COMMENT_NAMES = ("comments", "commentlist", "comment-list", "responses", "discussion", "replies", "reader-comments", "thread",
                 "respond", "feedback", *"$$$$$$")
COMMENTS = (("div", "<div class=comment><p>#</p></div>"), ("section", "<div><b>#</b><p>#</p></div>"), ("ol", "<li>#</li>"),
            ("ul", "<li class=comment><p>#</p></li>"), ("section", "<article><header>#</header><p>#</p></article>"),
            ("div", "<p>#</p>"), ("section", "<p>#</p>"), ("ol", "<li><p>#</p><a href=/>#</a></li>"))


def page_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    count = len(blocks)
    path_cells = [row * PATH_SIZE + crc32(name.encode()) % PATH_SIZE for row, b in enumerate(blocks)
                  for name in {part for name in b.path for part in (name, name[:STEM])}]
    words = [b.text.lower().encode().split() for b in blocks]
    word_cells = [row * WORD_SIZE + crc32(word) % WORD_SIZE for row, found in enumerate(words) for word in found]
    path = np.minimum(np.bincount(np.array(path_cells, np.int64), minlength=count * PATH_SIZE), 1).reshape(count, -1)
    word = np.bincount(np.array(word_cells, np.int64), minlength=count * WORD_SIZE).reshape(count, -1)
    sizes = np.array([len(found) for found in words])
    measures = np.stack([np.log1p(sizes) / 5, [b.linked for b in blocks], [b.text[-1] in ".!?" for b in blocks],
                         np.arange(count) / count], axis=1)
    return np.hstack([path, word / np.maximum(sizes, 1)[:, None], measures]).astype(np.float32)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, steps first, and for each page and step the place of the same block read from the end."""
    steps = max(len(p) for p in pages)
    inputs = np.zeros((steps, len(pages), pages[0].shape[1]), dtype=np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
    sizes = np.array([len(p) for p in pages])
    at = np.arange(steps)[:, None]
    return inputs, np.where(at < sizes, sizes - 1 - at, at)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One reading direction: gates in the order input, forget, output, new content."""

    def __init__(self, rng: np.random.Generator):
        self.w = (rng.standard_normal((INPUTS, 4 * HIDDEN)) / np.sqrt(INPUTS)).astype(np.float32)
        self.u = (rng.standard_normal((HIDDEN, 4 * HIDDEN)) / np.sqrt(HIDDEN)).astype(np.float32)
        self.b = np.zeros(4 * HIDDEN, dtype=np.float32)
        self.b[HIDDEN:2 * HIDDEN] = 1

    def read(self, inputs: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        given = inputs @ self.w + self.b
        state = cell = np.zeros((inputs.shape[1], HIDDEN), dtype=np.float32)
        states, kept = np.empty((*inputs.shape[:2], HIDDEN), dtype=np.float32), []
        for step, own in enumerate(given):
            gates = own + state @ self.u
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            content = np.tanh(gates[:, 3 * HIDDEN:])
            before, took = cell, state
            cell = opened[:, HIDDEN:2 * HIDDEN] * cell + opened[:, :HIDDEN] * content
            shown = np.tanh(cell)
            state = states[step] = opened[:, 2 * HIDDEN:] * shown
            kept.append((opened, content, before, shown, took))
        return states, kept

    def slopes(self, inputs: np.ndarray, kept: list[tuple[np.ndarray, ...]], wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of ``w``, ``u`` and ``b`` from the slopes of the states, through time."""
        gates, u = np.empty((*inputs.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(self.u)
        state = cell = np.zeros((inputs.shape[1], HIDDEN), dtype=np.float32)
        for step in range(len(inputs) - 1, -1, -1):
            opened, content, before, shown, took = kept[step]
            entry, forget, out = np.split(opened, 3, axis=1)
            state = state + wanted[step]
            cell = cell + state * out * (1 - shown ** 2)
            gates[step] = np.hstack([cell * content * entry * (1 - entry), cell * before * forget * (1 - forget),
                                     state * shown * out * (1 - out), cell * entry * (1 - content ** 2)])
            u += took.T @ gates[step]
            state, cell = gates[step] @ self.u.T, cell * forget
        return [np.einsum("tbi,tbg->ig", inputs, gates, optimize=True), u, gates.sum(axis=(0, 1))]


@dataclass
class BlockLabeller:
    forward: Lstm
    backward: Lstm
    out: np.ndarray

    def _read(self, inputs: np.ndarray, mirror: np.ndarray):
        pages = np.arange(inputs.shape[1])
        flipped = inputs[mirror, pages]
        there, kept_there = self.forward.read(inputs)
        back, kept_back = self.backward.read(flipped)
        states = np.concatenate([there, back[mirror, pages]], axis=2)
        return _sigmoid(states @ self.out[:-1] + self.out[-1]), states, flipped, kept_there, kept_back

    def main_text(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page which blocks belong to its main text."""
        order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
        labels: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        while order and len(pages[order[0]]):
            batch, order = np.split(order, [max(1, CELLS // len(pages[order[0]]))])
            batch = [i for i in batch if len(pages[i])]
            chances = self._read(*_padded([pages[i] for i in batch]))[0]
            for column, i in enumerate(batch):
                labels[i] = chances[:len(pages[i]), column] >= 0.5
            order = order.tolist()
        return labels


def train_labeller(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, seed: int = 5) -> BlockLabeller:
    """Fit the labeller to pages (as vectors) with a 0 or 1 for each block, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller(Lstm(rng), Lstm(rng), np.zeros(2 * HIDDEN + 1, dtype=np.float32))
    values = [model.forward.w, model.forward.u, model.forward.b, model.backward.w, model.backward.u, model.backward.b, model.out]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        chosen = rng.choice(len(pages), min(len(pages), 64), replace=False)
        inputs, mirror = _padded([pages[i] for i in chosen])
        chances, states, flipped, kept_there, kept_back = model._read(inputs, mirror)
        error = np.zeros_like(chances)
        for column, i in enumerate(chosen):
            error[:len(labels[i]), column] = chances[:len(labels[i]), column] - labels[i]
        error /= sum(len(labels[i]) for i in chosen)
        wanted = error[:, :, None] * model.out[:-1]
        back = wanted[:, :, HIDDEN:][mirror, np.arange(len(chosen))]
        slopes = [*model.forward.slopes(inputs, kept_there, wanted[:, :, :HIDDEN]),
                  *model.backward.slopes(flipped, kept_back, back),
                  np.append(np.einsum("tbh,tb->h", states, error), error.sum())]
        for value, slope, one, two in zip(values, slopes, first, second, strict=True):
            one += 0.1 * (slope - one)
            two += 0.01 * (slope ** 2 - two)
            value -= 0.02 * (one / (1 - 0.9 ** turn)) / (np.sqrt(two / (1 - 0.99 ** turn)) + 1e-8)
    return model


def practice_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A made-up page around some of the given texts, and which of its blocks are main text."""
    mark = "␟"
    pick = lambda choices: choices[rng.integers(len(choices))]
    short = lambda: " ".join(pick(texts).split()[:rng.integers(1, 12)])
    name = lambda: "".join(map(chr, rng.integers(97, 123, 8)))

    def filled(pattern: str, long: float, before: str = "") -> str:
        """The pattern with a text in each gap, a whole one with the chance ``long``."""
        first, *rest = pattern.split("#")
        return first + "".join(before + (pick(texts) if rng.random() < long else short()) + part for part in rest)

    def around(patterns: tuple[str, ...], most: int) -> str:
        return "".join(filled(pick(patterns), 0.2) for _ in range(rng.integers(0, most + 1)))

    def comments(names: tuple[str, ...]) -> str:
        tag, item = pick(COMMENTS)
        title = "<h3>#</h3>" * (tag in ("div", "section") and rng.random() < 0.5)
        attribute = pick(("class", "id"))
        return filled(f"<{tag} {attribute}={pick(names)}>{title}{item * rng.integers(1, 6)}</{tag}>", 0.6)

    body = [f"<h1>{mark}{short()}</h1>"] * (rng.random() < 0.9)
    for _ in range(rng.integers(1, 14)):
        if rng.random() < 0.15:
            part = pick(PARTS)
            items = ITEMS["l" if "l>*" in part else "t"]
            body.append(filled(part.replace("*", pick(items) * rng.integers(1, 6)), 0.2, mark))
        else:
            tag = pick(("p", "p", "p", "p", "li", "h2", "blockquote", "pre"))
            body.append(filled(f"<{tag}>#</{tag}>", 0.8, mark))
        if rng.random() < 0.08:
            body.append(around(WITHIN, 1))
    if rng.random() < 0.1:
        body.append(comments(COMMENT_NAMES[:-6]))
    title = f"<html><head><title>{short()}</title></head><body>"
    after = [around(AFTER, 4), comments(COMMENT_NAMES) * (rng.random() < 0.5)]
    page = title + around(BEFORE, 4) + pick(MAIN).replace("#", "".join(body)) + "".join(after[::pick((1, -1))])
    blocks = read_blocks(re.sub(r"(?<==)\$", lambda _: name(), page))
    main = np.array([mark in b.text for b in blocks], dtype=np.float32)
    return [b._replace(text=b.text.replace(mark, "") or " ") for b in blocks], main


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, practice_pages: int = PRACTICE_PAGES) -> BlockLabeller:
    """Train on practice pages made of the texts of ``sample_pages`` pages at most, chosen by a hash of their ids.

    Pages without id or of 100,000 characters or more give no texts for practice; an empty table
    gives a model trained on a single word.
    """
    sample = pages.where("page_id is not null and length(html) < 100000").orderBy(
        F.xxhash64("page_id"), "page_id").select("html").limit(sample_pages).collect()
    texts = [b.text.replace("<", " ").replace("&", " ") for row in sample for b in read_blocks(row["html"])]
    rng = np.random.default_rng(3)
    practice = [practice_page(rng, texts or ["text"]) for _ in range(practice_pages)]
    return train_labeller([page_vectors(blocks) for blocks, _ in practice], [main for _, main in practice])


def extract_text(spark: SparkSession, pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id, url, text``: the main text of every page, its blocks joined by line breaks.

    A null or empty page, or one without main text, gives an empty text.  Each input row gives
    one output row, so an empty table gives none; other columns play no part.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = [read_blocks(page) for page in batch.column(2).to_pylist()]
            vectors = [page_vectors(blocks) if blocks else np.zeros((0, INPUTS)) for blocks in read]
            texts = ["\n".join(b.text for b, main in zip(blocks, labels, strict=True) if main)
                     for blocks, labels in zip(read, shared.value.main_text(vectors), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html")).toDF(
        "page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
