"""Main text of web pages, told from menus, adverts and comments by a recurrent network.

A page is read as the sequence of its text blocks. Each block is described by
the elements around it (tags, classes and ids) and by its hashed words. A small
bidirectional LSTM reads the whole sequence in both directions and decides for
every block whether it belongs to the article, so a decision can rest on what
comes much earlier or later in the page.

The network is trained on the spot from pages whose markup says what is what
(``article`` and ``main`` elements) and from the same texts dressed in other
common layouts, where only class names and order give the parts away.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, blocks, words

#: Pages that the fit looks at, and layouts made from their texts.
SAMPLE_PAGES = 150
DRESSED_PAGES = 450

#: Blocks of text, or different paths to them, that are looked at together, unless one page has more.
BLOCKS_AT_ONCE = 20_000

PATH, WORDS, SHAPE = 160, 16, 4
HIDDEN = 12

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var".split())
#: Parts of a formula: they stand in the line, but two side by side (as in a fraction) aren't one word.
_FORMULA = frozenset("maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
                     "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation "
                     "annotation-xml".split())
_INLINE |= _FORMULA | {"math"}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())

#: Attributes of a tag; a quote opens a value only right behind the equals sign, elsewhere it is a character like others.
_ATTRIBUTES = r"""(?:[^=>]|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
#: A comment, an element whose content is no text, or a tag. An unclosed one reaches to the end; ``<svg/>`` is whole.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])""" + _ATTRIBUTES + r"""(?<=/)>|"""
    r"""<(script|style|noscript|template|iframe|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)(""" + _ATTRIBUTES + ")>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Page:
    """The text blocks of a page in order, with the number of each one's path and its share of link text."""

    texts: list[str] = field(default_factory=list)
    paths: list[int] = field(default_factory=list)
    links: list[float] = field(default_factory=list)


class Parser:
    """Cuts pages into blocks; paths (elements around a block) are numbered once for all pages."""

    def __init__(self):
        self.paths: dict[tuple[int, tuple[str, ...]], int] = {}
        self.vectors: list[np.ndarray] = [np.zeros(PATH, np.float32)]
        #: Whether a path leads into an article, and whether into a part that never belongs to one.
        self.article, self.unwanted = [False], [False]
        self.elements: dict[tuple[str, str], tuple[str, ...]] = {}

    def element(self, tag: str, attributes: str) -> tuple[str, ...]:
        """A tag with the words in its class, id and role."""
        found = self.elements.get((tag, attributes))
        if found is None:
            parts = {p.lower() for m in _NAMES.finditer(attributes) for p in _PART.findall(m[1] or m[2] or m[3] or "")}
            found = (tag, *("." + p for p in sorted(parts)))
            if len(self.elements) < 100_000:
                self.elements[tag, attributes] = found
        return found

    def path(self, parent: int, element: tuple[str, ...]) -> int:
        """The number of an element's path below ``parent``."""
        key = (parent, element)
        if key not in self.paths:
            vector = self.vectors[parent].copy()
            for name in element:
                vector[zlib.crc32(name.encode()) % PATH] = 1
            self.paths[key] = len(self.vectors)
            self.vectors.append(vector)
            self.article.append(self.article[parent] or "article" in element or "main" in element)
            self.unwanted.append(self.unwanted[parent] or not UNWANTED.isdisjoint(element))
        return self.paths[key]

    def parse(self, source: str) -> Page:
        page, stack, pieces, linked, in_link, at = Page(), [("", 0)], [], 0, False, 0
        part_ended = -1

        def flush():
            nonlocal linked
            if pieces:
                raw = "".join(pieces)
                text = " ".join((entities.unescape(raw) if "&" in raw else raw).split())
                if text:
                    page.texts.append(text)
                    page.paths.append(stack[-1][1])
                    page.links.append(min(1.0, linked / len(raw)))
                pieces.clear()
                linked = 0

        for m in _TOKEN.finditer(source):
            if m.start() > at:
                pieces.append(source[at:m.start()])
                if in_link:
                    linked += m.start() - at
            at = m.end()
            tag = m[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _INLINE:
                if tag == "a":
                    in_link = not m[2]
                elif tag in _FORMULA:
                    if m[2]:
                        part_ended = at
                    elif part_ended == m.start():
                        pieces.append(" ")
            elif tag == "br" or tag == "wbr" or tag == "img":
                pieces.append(" " if tag == "br" else "")
            else:
                flush()
                if m[2]:
                    for k in range(len(stack) - 1, 0, -1):
                        if stack[k][0] == tag:
                            del stack[k:]
                            break
                elif tag not in _VOID:
                    top = stack[-1][0]
                    if top == "p" or top == tag and tag in _CLOSED_BY_NEXT:
                        stack.pop()
                    stack.append((tag, self.path(stack[-1][1], self.element(tag, m[4]))))
        if at < len(source):
            pieces.append(source[at:])
        flush()
        return page


def describe(parser: Parser, pages: list[Page]) -> np.ndarray:
    """One row of features for every block of all pages."""
    texts = [t for p in pages for t in p.texts]
    out = np.zeros((len(texts), PATH + WORDS + SHAPE), np.float32)
    if not texts:
        return out
    out[:, :PATH] = np.stack(parser.vectors)[np.concatenate([p.paths for p in pages]).astype(np.int64)]
    count = np.zeros(len(texts))
    for b in blocks(pa.array(texts, pa.large_string())):
        w, rows = words(b), slice(b.first, b.first + len(b))
        bucket = w.owners() * WORDS + (w.hashes % U64(WORDS)).astype(np.int64)
        count[rows] = np.diff(w.first)
        out[rows, PATH:PATH + WORDS] = np.bincount(bucket, minlength=len(b) * WORDS).reshape(-1, WORDS)
    out[:, PATH:PATH + WORDS] /= np.maximum(count, 1)[:, None]
    out[:, -4] = np.log1p(count) / 5
    out[:, -3] = np.concatenate([p.links for p in pages])
    out[:, -2] = [t[-1] in ".!?" for t in texts]
    out[:, -1] = 1
    return out


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


class Labeller:
    """A bidirectional LSTM over block sequences with one yes-or-no output per block."""

    def __init__(self, seed: int = 7):
        random, width = np.random.default_rng(seed), PATH + WORDS + SHAPE
        make = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {f"{n}{d}": make(*s) for d in "fb" for n, s in
                        (("x", (width, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)))} | {
                            "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str, learn: bool = False):
        """States of one direction over (steps, pages, features); steps past a page's end carry the state on.

        With ``learn`` what backpropagation needs of every step is kept, too.
        """
        steps, n, _ = x.shape
        gates, wh = x @ self.weights["x" + d], self.weights["h" + d]
        h, c, kept = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32), []
        hidden = np.zeros((steps, n, HIDDEN), np.float32)
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = gates[t] + h @ wh
            s, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN:2 * HIDDEN], s[:, 2 * HIDDEN:]
            new = f * c + i * g
            tanh = np.tanh(new)
            m = mask[t][:, None]
            if learn:
                kept.append((t, h, c, i, f, o, g, tanh, m))
            c, h = np.where(m, new, c), np.where(m, o * tanh, h)
            hidden[t] = h
        return hidden, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, d)[0] for d in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy, by backpropagation through both directions."""
        runs = {d: self._run(x, mask, d, learn=True) for d in "fb"}
        both = np.concatenate([runs[d][0] for d in "fb"], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - y) * mask / mask.sum()
        slopes = {"out": np.tensordot(error, both, 2), "bias": error.sum(keepdims=True).reshape(1)}
        for k, d in enumerate("fb"):
            back = error[:, :, None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            wh, dz = self.weights["h" + d], np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            dh, dc, slopes["h" + d] = 0.0, 0.0, np.zeros_like(wh)
            for t, h, c, i, f, o, g, tanh, m in reversed(runs[d][1]):
                total = dh + back[t]
                into = (dc + total * o * (1 - tanh ** 2)) * m
                z = np.concatenate([into * g * i * (1 - i), into * c * f * (1 - f), total * m * tanh * o * (1 - o),
                                    into * i * (1 - g ** 2)], axis=1)
                dz[t] = z
                slopes["h" + d] += h.T @ z
                dh, dc = z @ wh.T + np.where(m, 0, total), into * f + np.where(m, 0, dc)
            slopes["x" + d] = np.tensordot(x, dz, ((0, 1), (0, 1)))
        return slopes

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 14, batch: int = 40) -> Labeller:
        """Adam over shuffled batches of (features, labels) sequences."""
        random, step = np.random.default_rng(11), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(rounds):
            order = random.permutation(len(sequences))
            for at in range(0, len(order), batch):
                part = [sequences[k] for k in order[at:at + batch]]
                x, mask = padded([s[0] for s in part])
                y = padded([s[1][:, None] for s in part])[0][:, :, 0]
                step += 1
                for k, slope in self.gradients(x, mask, y).items():
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                    self.weights[k] = self.weights[k] - 0.02 * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side as (steps, sequences, features), and where they have a row."""
    steps = max((len(r) for r in rows), default=0)
    x = np.zeros((steps, len(rows), rows[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(rows)), bool)
    for k, r in enumerate(rows):
        x[:len(r), k], mask[:len(r), k] = r, True
    return x, mask


#: How sites mark the parts of a page that aren't the article: tag, then class or id.
BOILERPLATE = (
    "nav", "ul menu", "div navbar", "div nav links", "div breadcrumb", "header", "div header", "div masthead",
    "div site title", "footer", "div footer", "div copyright", "aside", "div sidebar", "div widget", "div related posts",
    "div recommended", "div cookie notice", "div consent banner", "div notice", "div alert", "div popup", "div ad",
    "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "form", "form search", "div newsletter",
    "div subscribe", "div login", "div share buttons", "div social", "section comments", "div comments", "div comment",
    "ol comment list", "div disqus thread", "div replies", "div reader comments", "div tags", "div pagination",
)
#: Those that often stand between the paragraphs of an article.
WITHIN = tuple(k for k in BOILERPLATE if re.search(r"\b(ad|ads|advert\w*|sponsored|promo|related|share|comments|aside)\b", k))
#: How sites mark the article.
ARTICLE = (
    "article", "main", "div content", "div article", "div post", "div post body", "section entry content",
    "div entry", "div story body", "div article text", "div main", "div main content", "section", "div text", "div page",
)
_LINES = ("p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "div", "pre", "td")
#: Tags and names of parts that never belong to an article.
UNWANTED = frozenset("nav header footer aside form title head button select figcaption".split()) | (
    {"." + w for kind in BOILERPLATE for w in kind.split()[1:]} - {".posts", ".site", ".title", ".list"})


def dressed(parser: Parser, texts: list[str], random: np.random.Generator) -> tuple[Page, np.ndarray]:
    """A page in an invented layout around real texts, and which of its blocks are the article."""
    page, labels = Page(), []
    pick = lambda options: options[int(random.integers(len(options)))]

    def add(parent: int, kind: str, n: int, good: bool) -> int:
        tag, *names = kind.split()
        top = parser.path(parent, (tag, *("." + x for x in sorted(names))))
        for _ in range(n):
            text = pick(texts)
            if not good and random.random() < 0.6 or random.random() < 0.1:
                text = " ".join(text.split()[:int(random.integers(1, 9))])
            page.texts.append(text)
            page.paths.append(parser.path(top, (pick(_LINES),)) if random.random() < 0.9 else top)
            page.links.append(float(random.random() < (0.05 if good else 0.4)))
            labels.append(good)
        return top

    body = parser.path(parser.path(0, ("html",)), ("body",))
    if random.random() < 0.4:
        body = parser.path(body, ("div", pick((".wrapper", ".container", ".page", ".site"))))
    for _ in range(int(random.integers(0, 4))):
        add(body, pick(BOILERPLATE), int(random.integers(1, 7)), False)
    kind = pick(ARTICLE)
    top = add(body, kind, int(random.integers(1, 9)), True)
    while random.random() < 0.45:  # an advert or a form between paragraphs, or comments after them
        add(top, pick(BOILERPLATE if random.random() < 0.4 else WITHIN), int(random.integers(1, 4)), False)
        if random.random() < 0.7:
            add(body, kind, int(random.integers(1, 6)), True)
    for _ in range(int(random.integers(0, 4))):
        add(body, pick(BOILERPLATE), int(random.integers(1, 5)), False)
    return page, np.array(labels, np.float32)


def marked(parser: Parser, page: Page) -> np.ndarray | None:
    """Which blocks are the article by the page's own markup; None if it doesn't say."""
    inside = [parser.article[p] and not parser.unwanted[p] for p in page.paths]
    return np.array(inside, np.float32) if any(inside) else None


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = SAMPLE_PAGES,
        layouts: int = DRESSED_PAGES, most_chars: int = 200_000, most_blocks: int = 200) -> Labeller:
    """Train on at most ``most`` pages, taken in a repeatable hash order, and ``layouts`` invented layouts.

    Of a page to learn from, ``most_chars`` characters and ``most_blocks`` blocks are read at most; this
    bounds what the driver holds. Pages are extracted whole whatever their length.
    """
    known = pages.where(F.col(html_col).isNotNull()).select(
        F.xxhash64(id_col, html_col).alias("key"), F.col(html_col).alias("html"))
    # The keys are chosen alone, so that no other page travels to the driver.
    keys = known.select("key").distinct().orderBy("key").limit(most)
    chosen = (known.join(F.broadcast(keys), "key").dropDuplicates(["key"])
              .select("key", F.substring("html", 1, most_chars).alias("html")).orderBy("key").collect())
    parser, random, sequences = Parser(), np.random.default_rng(5), []
    read = [parser.parse(r["html"]) for r in chosen]
    texts = [t for p in read for t in p.texts] or ["Text."]
    for page in read:
        labels = marked(parser, page)
        if labels is not None:
            sequences.append((page, labels))
    sequences += [dressed(parser, texts, random) for _ in range(layouts)]
    rows = describe(parser, [p for p, _ in sequences])
    ends = np.cumsum([len(p.texts) for p, _ in sequences])
    return Labeller().fit([(x[:most_blocks], y[:most_blocks]) for x, (_, y) in zip(np.split(rows, ends[:-1]), sequences)])


def articles(model: Labeller, parser: Parser, read: list[Page]) -> list[str]:
    """The text of each page's article, pages of like length labelled side by side."""
    rows = describe(parser, read)
    starts = np.concatenate([[0], np.cumsum([len(p.texts) for p in read])]).astype(np.int64)
    out = [""] * len(read)
    order = sorted((k for k in range(len(read)) if read[k].texts), key=lambda k: -len(read[k].texts))
    while order:
        # The longest is first, so no more blocks than these are padded.
        side = max(1, min(32, BLOCKS_AT_ONCE // len(read[order[0]].texts)))
        part, order = order[:side], order[side:]
        score = model.scores(*padded([rows[starts[k]:starts[k + 1]] for k in part]))
        for j, k in enumerate(part):
            out[k] = "\n".join(t for t, s in zip(read[k].texts, score[:, j]) if s >= 0.5)
    return out


def extract(pages: DataFrame, model: Labeller, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the source, with the article's ``text`` and ``n_chars``.

    Blocks of the article stand in page order, one per line, with character
    references decoded and white space inside a block made one space. A page
    that is null, empty or has no article has an empty text. Columns with one
    of the new names, in upper or lower case, are replaced. A page is held in memory as a whole, with about
    a kilobyte for each of its blocks and open elements.
    """
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text", "n_chars")]

    def texts(sources):
        """The article of each page, for about :data:`BLOCKS_AT_ONCE` blocks at a time."""
        parser, read, waiting = Parser(), [], 0
        for source in sources:
            read.append(parser.parse(source.as_py() or ""))
            waiting += len(read[-1].texts)
            if waiting >= BLOCKS_AT_ONCE or len(read) == 256:
                yield from articles(model, parser, read)
                read, waiting = [], 0
                if len(parser.vectors) > BLOCKS_AT_ONCE:
                    parser = Parser()
        yield from articles(model, parser, read)

    def run(batches):
        for batch in batches:
            out = list(texts(batch.column(html_col)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())],
                names=[*kept, "text", "n_chars"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept]
    return pages.select(*kept, html_col).mapInArrow(run, ", ".join([*schema, "text string", "n_chars long"]))
