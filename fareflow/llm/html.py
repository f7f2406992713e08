"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from few templates. A wrapper describes them all as a
union-free regular expression over containers of text: a sequence in which a
container may be optional or repeated and whose text is either fixed or a slot.
It is inferred by aligning one page after another with the wrapper so far. What
only one side has becomes optional, what stands several times becomes repeated,
and text that differs becomes a slot. Each paragraph is compared on its own. The
wrapper then tells which container holds the host's articles, and which text in
them belongs to the site.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import stored

# A tag without its > ends where the next one begins, so every alternative matches where it
# starts and takes time in proportion to what it matches.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^<>])*+)(?:>|(?=<)|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label
    mark q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
# Blocks that end where the next one of the same family begins.
LEAVES = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
LEADS = frozenset("h1 h2 h3 h4 h5 h6 dt th td".split())
# Elements, and names in class, id or role, that mark what isn't part of an article. A name
# may join several such words, with others that only speak of layout, as in site-footer.
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup promo
    related share sharing sidebar social sponsored subscribe widget""".split())
LAYOUT_WORDS = frozenset("""area article articles bar block bottom box buttons consent container content global header
    icons inner item items left links list main media page panel post posts primary right secondary section signup
    site slot top unit wrap wrapper""".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Names on these speak of the page's layout, as in <body class="no-sidebar">, or of their text.
NEVER_JUDGED = ARTICLE_TAGS | LEAVES | {"html", "body"}
# A wrapper of more parts tells containers apart by their tags alone.
MAX_PARTS = 500
# So many different pages show what belongs to their site, however much of them it is.
SITE_PAGES = 5


class Block(NamedTuple):
    """A piece of text between block boundaries, and the container it stands in.

    ``leads`` tells that it is a heading, term or table cell, which goes with what follows.
    """

    container: str
    text: str
    leads: bool


class Part(NamedTuple):
    """A container in a wrapper.

    ``fixed`` is the text's hash, or 0 for a slot, and ``size`` its length. ``page`` is the
    hash of the page it was seen on, or 0 if it was seen on pages that differ.
    """

    container: str
    optional: bool
    repeated: bool
    fixed: int
    page: int
    size: int

    @property
    def template(self) -> bool:
        """Whether this is text of the site rather than of a page."""
        return self.fixed != 0 and not self.optional and self.page == 0


def _label(tag: str, attributes: str) -> str:
    """The tag with its classes, or with a ! in front if it isn't part of an article.

    Ids and names with digits often differ on every page, so they don't tell containers apart.
    """
    names = [(m[0].lower(), name) for m in _NAMES.findall(attributes) for name in "".join(m[1:]).lower().split()]
    bad = tag in BOILERPLATE_TAGS or (tag not in NEVER_JUDGED and any(_is_boilerplate(n) for _, n in names))
    return f"!{tag}" if bad else ".".join([tag, *sorted(
        n for kind, n in names if kind == "class" and not re.search(r"\d", n))])


@lru_cache(1 << 14)
def _is_boilerplate(name: str) -> bool:
    words = set(re.findall(r"[^\W\d_]+", name))
    return bool(words & BOILERPLATE_NAMES) and words <= BOILERPLATE_NAMES | LAYOUT_WORDS


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order, with character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    at = 0

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            blocks.append(Block("/".join(label for tag, label in stack if tag not in LEAVES
                                         or label[0] == "!"), text,
                                any(tag in LEADS for tag, _ in stack[-1:])))
        pieces.clear()

    for token in _TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        close()
        if token[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag in LEAVES and stack and stack[-1][0] in LEAVES and (
                    stack[-1][0] == tag or stack[-1][0] == "p"):
                stack.pop()
            elif stack and stack[-1][0] == "p":
                stack.pop()
            label = _label(tag, token[4])
            if tag == "header" and not any(t in ARTICLE_TAGS for t, _ in stack):
                label = "!header"
            stack.append((tag, label))
    pieces.append(page[at:])
    close()
    return blocks


@lru_cache(1 << 16)
def _in_article(container: str) -> bool:
    return any(step.split(".")[0] in ARTICLE_TAGS for step in container.split("/"))


def _hash(block: Block) -> int:
    return xxhash.xxh64_intdigest(f"{block.container}\0{block.text}") >> 1 or 1


def page_wrapper(blocks: list[Block]) -> list[Part]:
    """The wrapper of a single page: each of its texts is a fixed part of its own.

    Menus, adverts and the like have no part in it.
    """
    parts: dict[int, Part] = {}
    clean = [b for b in blocks if "!" not in b.container]
    page = xxhash.xxh64_intdigest("\0".join(b.text for b in clean)) >> 1 or 1
    for b in clean:
        key = _hash(b)
        parts[key] = Part(b.container, False, key in parts, key, page, len(b.text))
    return list(parts.values())


def _merged(one: list[Part], other: list[Part], fixed: int = 0) -> Part:
    """One part for all these parts of a container, which come from two wrappers."""
    both = one + other
    return Part(both[0].container, all(p.optional for p in one) or all(p.optional for p in other),
                max(len(one), len(other)) > 1 or any(p.repeated for p in both), fixed,
                both[0].page if len({p.page for p in both}) == 1 else 0, both[0].size)


def align(one: list[Part], other: list[Part]) -> list[Part]:
    """The wrapper that matches all pages that either of two wrappers matches.

    Text inside ``article`` and ``main`` elements is aligned apart from the rest, so
    pages without such an element, like a site's lists, say nothing about articles.
    """
    result = []
    for inside in (False, True):
        x, y = ([p for p in parts if _in_article(p.container) == inside] for parts in (one, other))
        result += _aligned(x, y) if x and y else x or y
    return _simplified(result) if len(result) > MAX_PARTS else result


def _simplified(parts: list[Part]) -> list[Part]:
    """One part for all text of the same tags that isn't the site's."""
    groups: dict[str, list[Part]] = {}
    for p in parts:
        plain = re.sub(r"\.[^/]*", "", p.container)
        groups.setdefault(str(p.fixed) if p.template else plain, []).append(
            p if p.template else p._replace(container=plain))
    return [_merged(g, g, g[0].fixed if g[0].template else 0) for g in groups.values()]


def _aligned(one: list[Part], other: list[Part]) -> list[Part]:
    """One wrapper for two.

    Fixed texts that both have are matched in order. What stands between two matches is
    matched by container: it becomes a slot if both wrappers know the container.
    """
    common = {p.fixed for p in one if p.fixed} & {p.fixed for p in other}
    places = [[i for i, p in enumerate(parts) if p.fixed in common] for parts in (one, other)]
    matches = SequenceMatcher(None, [one[i].fixed for i in places[0]], [other[i].fixed for i in places[1]],
                              autojunk=False).get_matching_blocks() if common else []
    known = {p.container for p in one}, {p.container for p in other}
    result: list[Part] = []
    a = b = 0
    for i, j, size in matches:
        for x, y in zip(places[0][i:i + size], places[1][j:j + size]):
            result += _between(one[a:x], other[b:y], known)
            result.append(_merged([one[x]], [other[y]], one[x].fixed))
            a, b = x + 1, y + 1
    return result + _between(one[a:], other[b:], known)


def _between(one: list[Part], other: list[Part], known: tuple[set[str], set[str]]) -> list[Part]:
    groups: dict[str, tuple[list[Part], list[Part]]] = {}
    for side, parts in enumerate((one, other)):
        for p in parts:
            groups.setdefault(p.container, ([], []))[side].append(p)
    result = []
    for container, (x, y) in groups.items():
        if container in known[1 if x else 0]:
            result.append(_merged(x, y))
        else:
            result += [p._replace(optional=True) for p in x or y]
    return result


def article_root(wrapper: list[Part]) -> str:
    """The deepest container around all text of a host's pages that may be an article.

    This is text that differs between pages or that only some pages have, outside
    ``article`` and ``main`` elements. Where no text differs, all of it counts.
    """
    outside = [p for p in wrapper if not _in_article(p.container)]
    varied = [p for p in outside if not p.template]
    return "/".join(commonprefix([p.container.split("/") for p in varied or outside]))


def article_blocks(blocks: list[Block], root: str, template: Collection[int] = ()) -> list[Block]:
    """The blocks of a page's article.

    These are all within an ``article`` or ``main`` element if there are any, else all
    within ``root``, and on a page without that container all. Menus, adverts and the
    like never count, nor do texts whose hashes are in ``template``, except headings and
    labels of what is kept.
    """
    clean = [b for b in blocks if "!" not in b.container]
    chosen = ([b for b in clean if _in_article(b.container)]
              or [b for b in clean if not root or f"{b.container}/".startswith(f"{root}/")] or clean)
    if not template:
        return chosen
    kept: list[Block] = []
    follows = False
    for b in reversed(chosen):
        follows = _hash(b) not in template or (b.leads and follows)
        if follows:
            kept.append(b)
    return kept[::-1]


class Site(NamedTuple):
    """What the pages of a host have in common.

    ``pages`` holds hashes of up to ``SITE_PAGES`` different pages, ``chars`` and ``count``
    the length and the number of all.
    """

    parts: list[Part]
    pages: list[int]
    chars: int
    count: int

    def joined(self, other: Site) -> Site:
        return Site(align(self.parts, other.parts), sorted({*self.pages, *other.pages})[:SITE_PAGES],
                    self.chars + other.chars, self.count + other.count)

    def template(self) -> list[int]:
        """Hashes of the texts that belong to the site.

        A few pages that share most of their text are versions of one article, which
        belongs to them all.
        """
        shared = [p for p in self.parts if p.template]
        few = len(self.pages) < SITE_PAGES and 2 * self.count * sum(p.size for p in shared) > self.chars
        return [] if few else [p.fixed for p in shared]


def _site_of(page: str) -> Site:
    parts = page_wrapper(page_blocks(page))
    return Site(parts, sorted({p.page for p in parts}), sum(p.size for p in parts), 1)


def _fold(hosts: Iterator[tuple[str, Site]]) -> Iterator[pd.DataFrame]:
    """One row for each host among the pages or sites of a partition."""
    sites: dict[str, Site] = {}
    for host, site in hosts:
        sites[host] = sites[host].joined(site) if host in sites else site
    if sites:
        yield pd.DataFrame({
            "host": list(sites), "parts": [[p._asdict() for p in s.parts] for s in sites.values()],
            **{name: [getattr(s, name) for s in sites.values()] for name in ("pages", "chars", "count")},
            "root": [article_root(s.parts) for s in sites.values()],
            "template": [s.template() for s in sites.values()]})


def _fold_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _fold((host, _site_of(page)) for frame in frames for host, page in zip(frame["host"], frame["html"]))


def _fold_wrappers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _fold((row.host, Site([Part(**(p if isinstance(p, dict) else p.asDict())) for p in row.parts],
                                 list(row.pages), row.chars, row.count_))
                 for frame in frames for row in frame.rename(columns={"count": "count_"}).itertuples())


_LAYOUT = """host string, parts array<struct<container: string, optional: boolean, repeated: boolean,
             fixed: long, page: long, size: long>>, pages array<long>, chars long, count long, root string,
             template array<long>"""


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host: ``host``, its wrapper as ``parts``, the ``root`` of its
    articles, and hashes of the texts that all its pages share as ``template``.

    Each task first folds its own pages into one wrapper per host. These are merged in
    two steps, so a host with very many pages never meets in one task.
    """
    named = pages.where(F.col(html).isNotNull()).select(host_of(F.col(url)).alias("host"),
                                                        F.col(html).alias("html"))
    local = named.mapInPandas(_fold_pages, _LAYOUT).withColumn(
        "part", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = local.repartition("host", "part").drop("part").mapInPandas(_fold_wrappers, _LAYOUT)
    return some.repartition("host").mapInPandas(_fold_wrappers, _LAYOUT)


def main_text(html: Column, root: Column, template: Column) -> Column:
    """The text of a page's article, blocks separated by an empty line.

    ``root`` and ``template`` are those of the page's host in ``infer_wrappers``.
    """

    @F.arrow_udf("string")
    def texts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(["\n\n".join(b.text for b in article_blocks(
                page_blocks(page.as_py() or ""), root.as_py() or "", frozenset(shared.as_py() or ())))
                for page, root, shared in zip(*batch)], pa.string())

    return texts(html, root, template)


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                   column: str = "main_text") -> DataFrame:
    """The pages with their main text in ``column``.

    Every row stays, repeated ones too. The text is empty for null and empty pages and
    for those without an article. Pages without a URL share one wrapper.
    """
    wrappers = stored(infer_wrappers(pages, url, html).select(
        F.col("host").alias("_host"), F.col("root").alias("_root"),
        F.col("template").alias("_template")), "wrappers")
    return pages.withColumn("_host", host_of(F.col(url))).join(wrappers, "_host", "left").withColumn(
        column, main_text(F.col(html), F.col("_root"), F.col("_template"))).drop("_host", "_root", "_template")
