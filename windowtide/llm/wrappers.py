"""The article text of web pages, by wrappers learned for each host.

Pages of one host are mostly made from a few templates.  A *wrapper* is a
regular expression without unions over tags and text slots that fits all
pages seen so far.  It is built by aligning token streams: the next page is
laid beside the wrapper, and each mismatch is resolved.  Text that differs
becomes a slot; a run of equal elements becomes a repeated group; an element
that only one side has becomes optional.  Wrappers align with each other in
the same way, so each task folds its own pages into one wrapper per host and
only these are shuffled and folded again.  Every page takes part.

A wrapper's slots remember how much text they held, in and out of links, and
whether it was the same on all pages.  The article is the ``<article>`` or
``<main>`` element that has text, or else the innermost element outside of
which the host's pages have only links and text that they share.  Menus, headers,
footers, sidebars, notices, adverts, forms, comments and the like are known by
their tags and by whole names in their class, id and role, and don't count.
Names can mislead, so an element with most of a page's running text counts if
no article is beside it, and so do headings and sections whose id is only their
anchor.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtide.sources.sinks import work_dir, write_table

# Tags that are part of the running text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose content is never article text.
DROPPED = frozenset("nav header footer aside script style noscript template iframe svg canvas button select textarea "
                    "head title dialog object menu".split())
# Names in a class, id or role that mark what isn't article text, alone or joined with each other ("cookie-notice").
DROPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                          "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation "
                          "newsletter notice notices popup promo promoted promotion related replies responses search share "
                          "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that change nothing about such a name ("newsletter-box", "ad-wrapper").
HOLDER_WORDS = frozenset("area bar block box buttons card container form icons inner item items left links list outer panel right "
                         "section signup slot thread unit wrap wrapper".split())
# Longer names that mark it as a whole.
DROPPED_NAMES = frozenset("main-menu main-nav main-navigation page-footer page-header related-articles related-posts related-stories "
                          "site-footer site-header site-nav site-navigation".split())
# Elements whose id is the anchor of what they hold.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
# Elements that end where the next of their kind, or one of these, begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
NOT_IN_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                     "section table ul".split())

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")
HEADING = re.compile(r"h[1-6]\b")
# A block with this share of its text in links is a menu; the rest are signs between them, or the page one is on.
MOSTLY_LINKS = 0.8
# Characters of hosts and paths that may be copied to every executor.
MOST_BROADCAST = 1 << 24
# The last sign of the key of an element that isn't article text by its names, or by its tag.
MARKED, BY_TAG = "!", "~"
# Elements inside of more than this many others are taken for a part of the innermost of these; unclosed tags nest without end.
DEEPEST = 100


def _says_dropped(name: str) -> bool:
    words = WORDS.findall(name)
    telling = [w for w in words if w not in HOLDER_WORDS]
    return bool(telling) and (DROPPED_WORDS.issuperset(telling) or "-".join(words) in DROPPED_NAMES)


@lru_cache(1 << 14)
def _key(tag: str, attributes: str, in_article: bool) -> str:
    """A tag with the words of its class, id and role, which tell a template's elements apart, and a sign if it isn't article text by them or the tag."""
    marks = [(kind.lower(), names.lower().strip("\"'")) for kind, names in MARKS.findall(attributes)]
    words = sorted({w for _, names in marks for w in WORDS.findall(names)})
    # An article's own header has its headline.
    if tag in DROPPED and not (tag == "header" and in_article):
        return ".".join([tag, *words]) + BY_TAG
    telling = [names for kind, names in marks if kind != "id" or tag not in ANCHORED]
    marked = tag == "form" or tag not in ("html", "body", "article", "main") and any(
        _says_dropped(name) for names in telling for name in names.split())
    return ".".join([tag, *words]) + MARKED * marked


def _tag(key: str) -> str:
    return key.split(".")[0].rstrip(MARKED + BY_TAG)


def _is_dropped(key: str) -> bool:
    return key.endswith((MARKED, BY_TAG))


def blocks(html: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
    """Each block of text: the keys of the elements around it, a number for each of these, the text in plain, and how much of it is links.

    Marked elements with most of the page's running text lose their mark,
    unless there is a headline or much running text that no mark concerns.
    """
    found = list(_blocks(html))
    held: Counter[int] = Counter()
    total = free = 0
    headline = False
    for keys, numbers, text, linked in found:
        running = len(text) - linked
        if any(k.endswith(BY_TAG) for k in keys):
            continue
        total += running
        marked = {n: running for k, n in zip(keys, numbers) if k.endswith(MARKED)}
        held.update(marked)
        if not marked:
            free += running
            headline |= running > 0 and bool(keys) and bool(HEADING.match(keys[-1]))
    kept = {n for n, size in held.items() if 2 * size > total and 4 * free <= size and not headline}
    if not kept:
        return found
    return [(tuple(k.rstrip(MARKED) if n in kept else k for k, n in zip(keys, numbers)), numbers, text, linked)
            for keys, numbers, text, linked in found]


def _blocks(html: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
    """As :func:`blocks`, with all marks."""
    stack: list[str] = []
    numbers: list[int] = []
    flattened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = at = 0

    def flush():
        nonlocal linked
        text, held = " ".join(unescape("".join(parts)).split()), linked
        parts.clear()
        linked = 0
        if text:
            yield tuple(stack), tuple(numbers), text, min(held, len(text))

    for token in TOKENS.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        yield from flush()
        if token[2]:
            names = [_tag(k) for k in stack]
            if flattened[tag]:
                flattened[tag] -= 1
            elif tag in names:
                last = len(names) - 1 - names[::-1].index(tag)
                del stack[last:], numbers[last:]
        else:
            if stack and (tag in CLOSED_BY.get(_tag(stack[-1]), ()) or _tag(stack[-1]) == "p" and tag in NOT_IN_P):
                stack.pop()
                numbers.pop()
            if tag not in VOID and not token[4].endswith("/"):
                key = _key(tag, token[4], any(_tag(k) == "article" for k in stack))
                if len(stack) < DEEPEST or _is_dropped(key) and not any(map(_is_dropped, stack)):
                    stack.append(key)
                    numbers.append(token.start())
                else:
                    flattened[tag] += 1
    if at < len(html):
        parts.append(html[at:])
    yield from flush()


@dataclass
class Element:
    """A part of a wrapper: an element, or a group of elements in a row if ``key`` is empty."""

    key: str
    items: list["Element"] = field(default_factory=list)
    repeated: bool = False
    optional: bool = False
    text: int = 0  # characters in its own slots
    linked: int = 0  # of these, in links
    pages: int = 1  # that have it
    said: int | None = 0  # sum of its texts' checksums on each page; None if pages differ

    def __str__(self) -> str:
        inner = ("#text" if self.text else "") + "".join(map(str, self.items))
        body = f"<{self.key}>{inner}</{_tag(self.key)}>" if self.key else inner
        mark = {(True, True): "*", (True, False): "+", (False, True): "?"}.get((self.repeated, self.optional), "")
        return f"({body}){mark}" if mark else body

    def packed(self) -> list:
        return [self.key, self.repeated, self.optional, self.text, self.linked, self.pages, self.said, [i.packed() for i in self.items]]

    @staticmethod
    def unpacked(row: list) -> "Element":
        *own, items = row
        key, repeated, optional, text, linked, pages, said = own
        return Element(key, [Element.unpacked(i) for i in items], repeated, optional, text, linked, pages, said)


def merged(a: Element, b: Element, beside: bool = False) -> Element:
    """The element that fits whatever ``a`` or ``b`` fits; ``beside``: they are on the same pages, not on different ones."""
    if beside:
        pages, said = max(a.pages, b.pages), None if a.said is None or b.said is None else a.said + b.said
    else:
        pages, said = a.pages + b.pages, a.said if a.said == b.said else None
    return Element(a.key, folded(aligned(a.items, b.items, beside)), a.repeated or b.repeated, a.optional or b.optional,
                   a.text + b.text, a.linked + b.linked, pages, said)


def aligned(a: list[Element], b: list[Element], beside: bool = False) -> list[Element]:
    """One stream that fits both: a longest common subsequence is merged, the rest becomes optional."""
    if [x.key for x in a] == [x.key for x in b]:
        return [merged(x, y, beside) for x, y in zip(a, b)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i].key == b[j].key else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].key == b[j].key:
            out.append(merged(a[i], b[j], beside))
            i, j = i + 1, j + 1
            continue
        if j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            one, i = a[i], i + 1
        else:
            one, j = b[j], j + 1
        one.optional = True
        out.append(one)
    return out


def folded(items: list[Element]) -> list[Element]:
    """``items`` with equal neighbours, and equal pairs of neighbours, as repeated groups."""
    out: list[Element] = []
    for item in items:
        if out and out[-1].key == item.key and item.key:
            out[-1] = merged(out[-1], item, beside=True)
            out[-1].repeated = True
        elif len(out) > 2 and out[-3].key and [out[-3].key, out[-2].key] == [out[-1].key, item.key]:
            one, two = merged(out[-3], out[-1], beside=True), merged(out[-2], item, beside=True)
            out[-3:] = [Element("", [one, two], repeated=True)]
        elif len(out) > 1 and not out[-2].key and [x.key for x in out[-2].items] == [out[-1].key, item.key]:
            group = out[-2]
            group.items = [merged(group.items[0], out[-1], beside=True), merged(group.items[1], item, beside=True)]
            out.pop()
        else:
            out.append(item)
    return out


def page_wrapper(html: str) -> Element:
    """The wrapper that fits one page."""
    root = Element("page")
    path: list[Element] = [root]
    keys: tuple[str, ...] = ()
    for found, _, text, linked in blocks(html):
        same = next((i for i, (x, y) in enumerate(zip(keys, found)) if x != y), min(len(keys), len(found)))
        # A block right after one with the same elements around it is in an element of its own.
        same = min(same, len(found) - 1) if same == len(found) == len(keys) and found else same
        del path[same + 1:]
        for key in found[same:]:
            path.append(Element(key))
            path[-2].items.append(path[-1])
        path[-1].text += len(text)
        path[-1].linked += linked
        path[-1].said += crc32(text.encode("utf-8", "replace"))
        keys = found

    def fold(element: Element) -> Element:
        element.items = folded([fold(i) for i in element.items])
        return element

    return fold(root)


def article_path(wrapper: Element) -> tuple[str, ...]:
    """Keys of the elements from the page down to the one that holds the article."""
    def running(element: Element) -> int:
        if element.key and _is_dropped(element.key):
            return 0
        return element.text - element.linked + sum(map(running, element.items))

    def named(element: Element, path: tuple[str, ...]) -> list[tuple[int, tuple[str, ...]]]:
        here = path + ((element.key,) if element.key else ())
        if element.key and _is_dropped(element.key):
            return []
        if _tag(element.key) in ("article", "main") and running(element):
            inner = [x for i in element.items for x in named(i, here)]
            return inner or [(running(element), here)]
        return [x for i in element.items for x in named(i, here)]

    if marked := named(wrapper, ()):
        return max(marked)[1][1:]
    # Where all pages say the same, as copies or a single page do, shared text tells nothing.
    for shared in (True, False):
        if whole := _own_text(wrapper, wrapper.pages if shared else 0):
            break
    path, here = (), [wrapper]
    while whole:
        inside: dict[str, list[Element]] = {}
        for item in _elements(i for h in here for i in h.items):
            inside.setdefault(item.key, []).append(item)
        # The element that leaves out nothing of the pages' own text; single paragraphs aren't an article.
        holds = next((k for k, v in inside.items() if sum(_own_text(i, wrapper.pages if shared else 0) for i in v) == whole), None)
        if holds is None or not any(i.items for i in inside[holds]):
            break
        path, here = (*path, holds), inside[holds]
    return path


def _elements(items: Iterable[Element]) -> Iterator[Element]:
    """``items`` with the elements of groups in their place."""
    for item in items:
        if item.key:
            yield item
        else:
            yield from _elements(item.items)


def _own_text(element: Element, pages: int) -> int:
    """Characters in ``element`` that aren't dropped, links, or the same on most of a host's ``pages`` (0: not known)."""
    if element.key and _is_dropped(element.key):
        return 0
    own = element.text - element.linked
    if HEADING.match(element.key) and not element.repeated:
        own = element.text  # a headline often links to its own page
    elif element.linked >= MOSTLY_LINKS * element.text:
        own = 0
    if pages > 1 and element.said is not None and 2 * element.pages > pages:
        own = 0
    return own + sum(_own_text(i, pages) for i in element.items)


def article_text(html: str | None, path: tuple[str, ...]) -> str:
    """The text of ``html`` inside the elements ``path``, less what is dropped; of the whole page if it has no such element."""
    inside, anywhere = [], []
    tag = _tag(path[-1]) if path else ""
    # Elements that say what they are may carry another class on each page.
    named = tag in ("article", "main")
    held: Counter[int] = Counter()
    for keys, numbers, text, linked in blocks(html or ""):
        # The host's pages decide about the elements down to the article.
        if named:
            element = next((n for k, n in zip(keys, numbers) if _tag(k) == tag), None)
        else:
            element = 0 if tuple(k.rstrip(MARKED) for k in keys[:len(path)]) == path else None
        if not any(map(_is_dropped, keys[len(path):] if element is not None and not named else keys)):
            anywhere.append(text)
            if element is not None:
                inside.append((element, text))
                held[element] += len(text) - linked
    # Much shorter articles beside the page's own are teasers of others.
    longest = max(held.values(), default=0)
    return " ".join([text for element, text in inside if 2 * held[element] >= longest] or anywhere)


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, wrapper`` (as JSON, see :class:`Element`) and its ``article`` element's path, from all ``pages``."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Element] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = page_wrapper(html.as_py() or "")
                known[host] = merged(known[host], page) if host in known else page
        yield pa.RecordBatch.from_pydict({"host": pa.array(list(known), pa.string()),
                                          "wrapper": pa.array([json.dumps(w.packed()) for w in known.values()], pa.string())})

    def fold(part: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for row in part["wrapper"].sort_values():
            one = Element.unpacked(json.loads(row))
            whole = one if whole is None else merged(whole, one)
        return pd.DataFrame({"host": part["host"].iloc[:1], "wrapper": json.dumps(whole.packed()),
                             "article": [list(article_path(whole))]})

    return (
        pages.select(host(F.col(url_col)).alias("host"), html_col).mapInArrow(learn, "host string, wrapper string")
        .groupBy("host").applyInPandas(fold, "host string, wrapper string, article array<string>")
    )


def host(url):
    """The host of a URL in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url`` and the article's ``text`` for each row of ``pages``.

    White space inside a block becomes one space, and blocks are joined by
    one.  A null or empty page has an empty text.  Pages without a host are
    taken for one host's.  Repeated rows give repeated results; other columns
    play no part.
    """
    def extract(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([article_text(t.as_py(), tuple(p or ())) for t, p in zip(texts, paths.to_pylist())], pa.string())

    found = write_table(learn_wrappers(pages, url_col, html_col).select(F.col("host").alias("_host"), "article"),
                        work_dir(pages.sparkSession, "articles"))
    # Pages stay where they are if the paths are few, so that a host with very many isn't in one task.
    size = found.agg(F.sum(F.length("_host") + F.length(F.array_join("article", ".")) + 100)).first()[0] or 0
    found = F.broadcast(found) if size <= MOST_BROADCAST else found
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    text = F.arrow_udf(extract, "string").asNondeterministic()("html", "article")
    return rows.join(found, host(F.col("url")) == F.col("_host"), "left").select(id_col, "url", text.alias("text"))
