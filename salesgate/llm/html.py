"""Main text of web pages by consensus of the pages of a host.

Pages of a host share a template, so they agree on where the article is. Every page scores its
containers by the text that stands in them outside links and boilerplate, and votes for the best
one's path: the tags and classes from the top down, numbers removed. The host's winning path, widened
while containers further out add text of the pages' own, then picks the container on each of its
pages; a page that lacks it falls back on its own best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.llm.frames import stored, with_results
from salesgate.llm.reputation import host_of

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|title|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)>
    |<[/!?][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: The path of an element that is an article by its name.
_ARTICLE = re.compile(r"/(?:article|main)[^/]*$")

#: Elements that can hold an article.
_CONTAINERS = frozenset("html body main article section div td".split())
#: Elements whose text is never an article's.
_BOILERPLATE = frozenset("nav header footer aside form button dialog menu head".split())
#: What a form holds when it wraps parts of the page, not only fields.
_PARTS = re.compile(r"<(?:(article|main|section|div|td|h1)|/?form)\b", re.IGNORECASE)
#: Elements that start a new block without holding others.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd tr table thead tbody th pre blockquote figure figcaption hr address center".split())
#: Elements that name a form's fields.
_LABELS = frozenset("label legend".split())
#: Words that mark boilerplate.
_MARK = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget|contentinfo|complementary)"
)
#: Names of classes and ids that begin or end with such a word. Those that only tell whether a page has such a part don't count.
_MARKS = re.compile(
    rf"(?:^|\s){_MARK}(?=$|[\s_-])|(?:^|\s)(?!(?:no|has|with|without|show|hide)[_-])[^\s]*[_-]{_MARK}(?=$|\s)", re.IGNORECASE
)


#: How many times more text a page's best container must hold than the host's for the page to differ.
OTHER_TEMPLATE = 4


class Block(NamedTuple):
    """A run of text and the containers around it, outermost first: (number on the page, path)."""

    text: str
    around: tuple[tuple[int, str], ...]
    linked: int


class _Open(NamedTuple):
    tag: str
    hidden: bool
    around: tuple[tuple[int, str], ...]


def _path(outer: str, name: str) -> str:
    """The path of a container: a digest of the path around it, and its own name."""
    return f"{blake2b(outer.encode(), digest_size=8).hexdigest() if outer else ''}/{name}"


def _wraps_parts(html: str, start: int) -> bool:
    """Whether the form whose content starts there holds parts of the page."""
    part = _PARTS.search(html, start)
    return part is not None and part[1] is not None


def page_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page in order, without boilerplate; broken markup is taken as it comes."""
    stack = [_Open("", False, ((0, ""),))]
    pieces: list[str] = []
    linked, link_from, length, number, done = 0, -1, 0, 0, 0

    def closed() -> Iterator[Block]:
        nonlocal linked, link_from, length
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            yield Block(text, stack[-1].around, linked)
        pieces.clear()
        linked, link_from, length = 0, -1, 0

    for m in _MARKUP.finditer(html):
        if m.start() > done and not stack[-1].hidden:
            pieces.append(html[done : m.start()])
            length += m.start() - done
        done = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            if link_from >= 0:
                linked += length - link_from
            link_from = -1 if m["end"] else length
        elif tag in _CONTAINERS or tag in _BOILERPLATE or tag in _BLOCKS or tag in _LABELS and any(o.tag == "form" for o in stack):
            yield from closed()
            if m["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1].tag in ("p", "li") and tag in _BLOCKS | {"div"}:
                stack.pop()
            if tag == "body" and stack[-1].tag == "head":
                stack.pop()
            top = stack[-1]
            names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(m["rest"])}
            marked = tag not in ("html", "body", "main", "article") and any(map(_MARKS.search, names.values()))
            plain = tag == "header" and any("article" in path for _, path in top.around) or tag == "form" and _wraps_parts(html, m.end())
            hidden = top.hidden or marked or tag in _LABELS or tag in _BOILERPLATE and not plain
            if tag in ("article", "main") and all(o.tag == "form" or not o.hidden or stack[k - 1].hidden for k, o in enumerate(stack)):
                hidden = False
            if tag in _CONTAINERS:
                number += 1
                name = re.sub(r"[0-9]+", "", ".".join([tag, *sorted(names.get("class", "").lower().split())]))
                stack.append(_Open(tag, hidden, (*top.around, (number, _path(top.around[-1][1], name)))))
            elif hidden and not top.hidden or tag in _BOILERPLATE:
                stack.append(_Open(tag, hidden, top.around))
    if not stack[-1].hidden:
        pieces.append(html[done:])
    yield from closed()


def best_container(blocks: list[Block]) -> tuple[int, str, float]:
    """The container with the most text of its own: (number, path, score).

    A block counts in full for the container it stands in and less for each one further out. Text
    in links doesn't count, and articles count threefold.
    """
    scores: dict[tuple[int, str], float] = {}
    for block in blocks:
        value = max(len(block.text) - 2.0 * block.linked, 0.0)
        for container in reversed(block.around):
            semantic = 3 if _ARTICLE.search(container[1]) else 1
            scores[container] = scores.get(container, 0.0) + semantic * value
            value *= 0.6
            if value < 0.01:
                break
    if not scores:
        return 0, "", 0.0
    (number, path), score = max(scores.items(), key=lambda item: (item[1], -item[0][0]))
    return number, path, score


def containers_outwards(blocks: list[Block], number: int) -> list[tuple[int, str, str]]:
    """A container and those around it: (number, path, text that it adds outside links).

    An article is whole, so nothing around it is listed.
    """
    around = next((b.around for b in blocks if any(n == number for n, _ in b.around)), ())
    chain = [c for c in around if c[0] <= number]
    place = {n: k for k, (n, _) in enumerate(chain)}
    added: list[list[str]] = [[] for _ in chain]
    for block in blocks:
        if len(block.text) > 2 * block.linked:
            added[next((place[n] for n, _ in reversed(block.around) if n in place), 0)].append(block.text)
    steps = []
    for (n, path), texts in zip(reversed(chain), reversed(added), strict=True):
        steps.append((n, path, "\n".join(texts)))
        if _ARTICLE.search(path):
            break
    return steps


def main_text(html: str, path: str | None) -> str:
    """The text of the containers at a path, one line per block.

    Where they hold nothing, or far less than the page's best container, the page has another template:
    then that container's text, or that of the outermost one that adds to it.
    """
    blocks = list(page_blocks(html))
    inside = "\n".join(b.text for b in blocks if any(p == path for _, p in b.around)) if path else ""
    number, _, score = best_container(blocks)
    if not inside or score > 3 * OTHER_TEMPLATE * len(inside):
        steps = containers_outwards(blocks, number)
        whole = next((n for n, _, added in reversed(steps) if added), 0)
        inside = "\n".join(b.text for b in blocks if any(n == whole for n, _ in b.around))
    return inside


def host_paths(pages: DataFrame) -> DataFrame:
    """The path of each host's articles.

    The best containers' paths are voted on: most votes, then the higher score, then by name. The
    winner is widened to the outermost container that adds text of the pages' own. What a container
    adds alike on all pages, while their articles differ, is the host's template.
    """
    step = T.StructType([T.StructField("outer", T.StringType()), T.StructField("added", T.LongType())])
    fields = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("steps", T.ArrayType(step))]
    )

    def votes(texts: pa.Array) -> list[pa.Array]:
        paths, scores, steps = [], [], []
        for text in texts:
            blocks = list(page_blocks(text.as_py() or ""))
            number, path, score = best_container(blocks)
            paths.append(path)
            scores.append(score)
            steps.append([{"outer": p, "added": crc32(t.encode("utf-8", "replace"))} for _, p, t in containers_outwards(blocks, number)])
        kind = pa.list_(pa.struct([("outer", pa.string()), ("added", pa.int64())]))
        return [pa.array(paths, pa.string()), pa.array(scores, pa.float64()), pa.array(steps, kind)]

    found = with_results(pages.select(host_of("url").alias("host"), "html"), "html", fields, votes, keep_text=False)
    steps = found.where("score > 0").select("host", "path", "score", F.posexplode("steps").alias("depth", "step"))
    counted = steps.groupBy("host", "path", "depth", "step.outer").agg(
        F.count("*").alias("votes"), F.sum("score").alias("score"),
        (F.min("step.added") != F.max("step.added")).alias("differs"), (F.max("step.added") > 0).alias("adds"),
    )
    own = F.max(F.when(F.col("depth") == 0, F.col("differs")))
    widest = lambda which: F.max_by("outer", F.when(which, F.col("depth")))
    whole = counted.groupBy("host", "path").agg(
        F.max("votes").alias("votes"), F.max("score").alias("score"),
        F.when(own, widest((F.col("depth") == 0) | F.col("differs"))).otherwise(widest((F.col("depth") == 0) | F.col("adds"))).alias("whole"),
    )
    return whole.groupBy("host").agg(F.max_by("whole", F.struct("votes", F.round("score", 3), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Append text and n_chars (code points) to pages (url, html).

    A null or empty page and one that holds boilerplate only have an empty text. Pages without a
    host vote together. Input columns of these names are replaced.
    """
    paths = stored(host_paths(pages), "host-paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    kept = [c for c in pages.columns if c not in ("text", "n_chars", "html")]
    placed = pages.join(paths, host_of("url") == F.col("_host"), "left").drop("_host")
    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", p.as_py()) for h, p in zip(batch["html"], batch["_path"], strict=True)]
            new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *new], names=kept + fields.names)

    rows = placed.select("html", "_path", *(f"`{c}`" for c in kept))
    return rows.mapInArrow(run, T.StructType([pages.schema[c] for c in kept] + fields.fields))
