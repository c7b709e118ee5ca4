"""Main text of web pages by templates deduced from the pages of each host.

Elements and blocks of text that occur equally often on every page of a host
form a class. Classes found on most pages are the host's template: their text is
the site's, and so is the frame around each article. What the template leaves
open is the article.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.llm.shared import Scratch

#: Elements that are never part of an article.
OUTSIDE = frozenset("nav footer aside button select textarea noscript template iframe svg dialog menu head".split())

#: Words in a class, id or role that name what is never part of an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo related share sidebar social sponsor sponsored subscribe".split())

#: Words that may stand beside them in a name, as in ``comment-list``. Any other
#: word gives the name another meaning, as in ``has-sidebar`` or ``share-price``.
BESIDE_NAMES = frozenset(
    "area articles bar block bottom box buttons container form global inner item items left link links list main "
    "outer panel posts primary reply right secondary section signup site slot thread top widget wrap wrapper".split())

#: Elements inside a line of text; any other ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split())

#: Elements whose own text is the site's or the page's as a whole.
BLOCKS = frozenset("div section body td center ul ol dl".split())

#: Elements that end where the next of their kind begins.
UNCLOSED = frozenset("p li tr td th dt dd option".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
_LETTERS = re.compile(r"[a-z]+")


class Element:
    """An element of a page, with the one around it."""

    __slots__ = ("tag", "token", "parent", "in_article", "never", "named", "holds", "outside")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)).lower() if attributes else ""
        self.tag, self.parent = tag, parent
        self.token = f"{tag}.{'.'.join(sorted(set(_LETTERS.findall(names))))}" if names else tag
        within = parent is not None and parent.in_article
        self.in_article = within or tag in ARTICLES
        frame = tag in ARTICLES or tag in ("html", "body")
        self.never = not frame and (tag in OUTSIDE or tag == "header" and not within
                                    or bool(attributes) and bool(_HIDDEN.search(attributes)))
        self.named = not frame and (tag == "form" or any(names_outside(n, within) for n in names.split()))
        self.holds = 0  # outermost articles inside, and for a form the headings of pages
        self.outside = False

    def around(self):
        """This element and those around it, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@functools.lru_cache(1 << 14)
def names_outside(name: str, in_article: bool) -> bool:
    """Whether a class, id or role names what is no part of an article: all its
    words must say so. The header of an article is part of it."""
    words = set(_LETTERS.findall(name))
    return not OUTSIDE_NAMES.isdisjoint(words - {"header"} if in_article else words) and words <= OUTSIDE_NAMES | BESIDE_NAMES


def parse(page: str) -> tuple[list[Element], list[tuple[Element | None, bool, str]]]:
    """A page's elements, and its text pieces in order, each with the innermost
    element around it and whether a new block starts there.

    A closing tag also closes what was left open inside; one without an opening
    tag closes nothing. An element is ``outside`` if it or one around it is no
    part of an article. Its name does not make it so if it holds the page's only
    article, nor is a form outside that holds an article or a page's heading.
    """
    elements, found, open_, at, new_block = [], [], None, 0, True
    counts: Counter[str] = Counter()

    def close(upto: Element) -> Element | None:
        for element in open_.around():
            counts[element.tag] -= 1
            if element is upto:
                return element.parent

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            found.append((open_, new_block, page[at:m.start()]))
            new_block = False
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            new_block |= bool(m["raw"])
            continue
        new_block |= tag not in INLINE
        if m["close"]:
            if counts[tag]:
                open_ = close(next(e for e in open_.around() if e.tag == tag))
        elif tag not in VOID:
            if tag not in INLINE and open_ is not None:
                block = next((e for e in open_.around() if e.tag not in INLINE), None)
                if block is not None and (block.tag == "p" or block.tag == tag and tag in UNCLOSED):
                    open_ = close(block)
            open_ = Element(tag, m["attributes"], open_)
            counts[tag] += 1
            elements.append(open_)
    if at < len(page):
        found.append((open_, new_block, page[at:]))

    articles = [e for e in elements if e.tag in ARTICLES and not (e.parent and e.parent.in_article)]
    for element in articles + [e for e in elements if e.tag == "h1"]:
        for around in element.around():
            around.holds += element.tag != "h1" or around.tag == "form"
    for e in elements:  # those around come first
        frame = e.holds > 0 and (e.tag == "form" or len(articles) == 1)
        e.outside = e.never or e.named and not frame or e.parent is not None and e.parent.outside
    return elements, found


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


_token_hash = functools.lru_cache(1 << 14)(_hash)


def block_texts(found: list[tuple]) -> tuple[list[int], list[int]]:
    """For each of a page's text pieces, the number of the innermost block around
    it; and for each block a hash of its own text outside of article elements, 0
    if that is blank."""
    numbers, owner, texts = {}, [], []
    for element, new_block, text in found:
        block = next((e for e in element.around() if e.tag in BLOCKS), None) if element else None
        number = numbers.setdefault(id(block), len(texts))  # the pieces keep their elements alive
        if number == len(texts):
            texts.append([])
        owner.append(number)
        if not (element and (element.outside or element.in_article)):
            texts[number].append(" " * new_block + text)
    plain = (" ".join(html.unescape("".join(t)).split()) for t in texts)
    return owner, [_hash("text " + t) if t else 0 for t in plain]


def page_tokens(page: str) -> list[tuple[int, str | None, bool, int, int, int]]:
    """A page's tokens as ``(token, article, is_text, n, depth, size)``.

    They are its elements by tag and names, its blocks by their text, and 0 for
    the page as a whole. ``n`` is how often each occurs; ``article`` names
    article elements, with their depth among such and the characters inside.
    """
    elements, found = parse(page)
    sizes: Counter[Element] = Counter()
    total = 0
    for element, _, text in found:
        size = len(text.strip())
        if size and not (element and element.outside):
            total += size
            if element and element.in_article:
                for around in element.around():
                    if around.tag in ARTICLES:
                        sizes[around] += size
    articles: dict[str, list[int]] = {}
    for element, size in sizes.items():
        own = articles.setdefault(element.token, [0, 0, 0])
        depth = sum(e.tag in ARTICLES for e in element.around())
        own[0], own[1], own[2] = own[0] + 1, max(own[1], depth), own[2] + size
    frame = Counter(e.token for e in elements if not e.outside and not e.in_article)
    texts = Counter(block_texts(found)[1])
    return [(0, None, False, 1, 0, total),
            *((_token_hash("article " + t), t, False, *own) for t, own in articles.items()),
            *((_token_hash(t), None, False, n, 0, 0) for t, n in frame.items()),
            *((t, None, True, n, 0, 0) for t, n in texts.items() if t)]


def main_text(page: str, slot: str | None, site: frozenset[int] = frozenset()) -> str:
    """The text in the article element ``slot``, or in any article element of a
    page without it. Where the host has no slot, all text that may be an
    article's, but for blocks whose hashes are in ``site``."""
    found = parse(page)[1]
    owner, hashes = block_texts(found) if site else ([0] * len(found), [0])
    blocks: dict[str, list[str]] = {"slot": [], "article": [], "left": [], "any": []}
    for (element, new_block, text), block in zip(found, owner, strict=True):
        if element and element.outside:
            text, new_block = "", True  # what is left out still parts the blocks
        in_article = element is not None and element.in_article
        for name, inside in (("slot", slot is not None and in_article and any(e.token == slot for e in element.around())),
                             ("article", slot is not None and in_article),
                             ("left", in_article or hashes[block] not in site), ("any", True)):
            if inside:
                blocks[name].append(" " * new_block + text)
            elif blocks[name]:
                blocks[name].append(" ")
    texts = (" ".join(html.unescape("".join(own)).split()) for own in blocks.values())
    return next((t for t in texts if t), "")


def host_templates(pages: DataFrame, share: float = 0.5, main_share: float = 0.8) -> DataFrame:
    """``(host, slot, site)``: the element that holds each host's articles, if
    it has one, and hashes of the blocks of text that belong to the site.

    ``pages`` has ``host``, ``page`` (equal for equal pages) and ``html``.
    Tokens that occur equally often on each of the host's different pages form
    a class; it is valid if it has two tokens or more and is found on more than
    ``share`` of these pages, and on two at least. The text of valid classes is
    the site's. The slot is the innermost article element that occurs once a
    page on more than ``share`` of them, with ``main_share`` of all text.

    Occurrences are compared by a hash that is summed up page by page, so a
    host's pages are never gathered. Its template has at most ``1 / share``
    times the tokens of an average page.
    """
    names = ["host", "page", "token", "article", "is_text", "n", "depth", "size"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), *[pa.int64()] * 3]

    def count(batches):
        for batch in batches:
            rows = [(host, page, *token) for host, page, text in zip(*(batch[c].to_pylist() for c in names[:2] + ["html"]), strict=True)
                    for token in page_tokens(text or "")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    tokens = pages.select("host", "page", "html").mapInArrow(
        count, "host string, page long, token long, article string, is_text boolean, n long, depth long, size long")
    key = ["host", "token", "article", "is_text"]
    once = tokens.groupBy(*key, "page").agg(F.max("n").alias("n"), F.max("depth").alias("depth"), F.max("size").alias("size"))
    found = once.groupBy(*key).agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("occurrences"), F.max("n").alias("most"),
        F.avg("depth").alias("depth"), F.sum("size").alias("size"))
    whole = F.col("token") == 0
    found = Scratch(pages.sparkSession, "templates").save(
        found.filter(whole | F.col("article").isNotNull() | (F.col("pages") > 1)), "found")
    hosts = found.filter(whole).select(F.col("host").alias("h"), F.col("pages").alias("of"), F.col("size").alias("all"))
    common = found.filter(~whole).join(hosts, F.col("host") == F.col("h")).filter(F.col("pages") > share * F.col("of"))
    is_slot = F.col("article").isNotNull() & (F.col("most") == 1) & (F.col("size") >= main_share * F.col("all"))
    classes = common.groupBy("host", "occurrences").agg(
        F.max(F.when(is_slot, F.struct("depth", "size", "article"))).alias("slot"),
        F.when((F.count("*") > 1) & (F.max("pages") > 1), F.collect_list(F.when(F.col("is_text"), F.col("token")))).alias("site"))
    return classes.groupBy("host").agg(F.max("slot").getField("article").alias("slot"), F.flatten(F.collect_list("site")).alias("site"))


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """The main text of every page: ``key, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out; character references are decoded, and
    white space between words is one space. A null or empty page has an empty
    text. Where a host has no article element, all text stays that is not in its
    template; a host with one page has none, and what both pages of a host with
    two have in common counts as the site's. If all of a page is in the template,
    all its text stays. Pages without a host, or with a null URL, share one
    template.
    Repeated rows each give a row; an empty table gives none.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(markup).alias("html"), host.alias("host"))
    scratch = Scratch(pages.sparkSession, "templates")
    slots = scratch.save(host_templates(source.withColumn("page", F.xxhash64("html"))), "slots")
    kind = pages.schema[key].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            texts = [main_text(h or "", slot, frozenset(site or ()) if slot is None else frozenset())
                     for h, slot, site in zip(*(batch[c].to_pylist() for c in ("html", "slot", "site")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[key, "url", "text", "n_chars"])

    joined = source.join(slots.withColumnRenamed("host", "h"), F.col("host") == F.col("h"), "left")
    return joined.select("key", "url", "html", "slot", "site").mapInArrow(
        extract, f"`{key}` {kind}, url string, text string, n_chars long")
