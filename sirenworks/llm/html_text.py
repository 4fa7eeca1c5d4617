"""Main text of web pages by template deduction from equivalence classes.

Pages of one host share a template. Every page is cut into elements, named by their path
from the root, and text blocks. Elements and constant texts that occur the same number of
times on the same pages form an equivalence class. Classes on enough of a host's pages are
valid; nested by their paths they are the host's template. Elements of valid classes that
occur once on a page frame slots, which hold what differs from page to page; a text belongs
to the innermost slot around it. Texts of a valid class are part of the template if the
class has such an element, too, or is on half of the pages.

Slots that are menus (mostly links) or whose element says that it is a menu, header,
footer, sidebar, notice, advert, form or reader comment are passed over, and so are the
template's texts. An element that holds the article, or most of the text of a page without
one, is never passed over, whatever it is called. If a slot is an ``article`` or ``main`` element, only such slots count,
with all their text. What is left is the page's text: references decoded, white space in a
block made one space, blocks joined by one space in page order.

Defined cases: NULL and empty pages give an empty text; pages without a URL form a host of
their own; a page that has none of its host's slots, and a host with too few pages for a
template, are read by their own elements; a page of nothing but template texts keeps them; unclosed elements end with their parent or, in
lists and tables, with the next item; repeated pages change nothing; other columns are kept, except
ones named like the added ones or ``_host`` and ``_template``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sirenworks.llm.texts import slices
from sirenworks.operators.joins import broadcast_if_small
from sirenworks.session import stage

# Pages a text of the template needs, and the share of a host's pages that a valid class needs.
LEAST_PAGES, LEAST_SHARE = 10, 0.2
# The share that a class of texts needs if no element comes and goes with them.
LEAST_TEXT_SHARE = 0.5
# Share of link text from which a slot is a menu.
MENU_LINKS = 0.6

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# Elements that end when another of these begins beside them.
ENDED_BY = {
    "li": frozenset(("li",)), "option": frozenset(("option",)), "tr": frozenset(("tr", "td", "th")),
    **dict.fromkeys(("td", "th"), frozenset(("td", "th"))), **dict.fromkeys(("dt", "dd"), frozenset(("dt", "dd"))),
}
# Elements deeper than this many levels count as part of the one at that level.
MOST_LEVELS = 256
# The same for elements that look set aside, within each other.
MOST_ASIDES = 16
ASIDE = frozenset("head nav header footer aside form button select menu dialog".split())
# Words in an element's class, id or role that mark it as something other than the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|respond|search|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widgets?)(?:$|[\s_-])",
    re.I,
)
ARTICLE = frozenset(("article", "main"))
# What a host's template consists of.
TEMPLATE = ("articles", "slots", "menus", "constants")


class Block(NamedTuple):
    """A run of text: the path of its elements, whether it is set aside, its text and how much of it is links."""

    path: str
    aside: bool
    text: str
    linked: int


class Found(NamedTuple):
    """A block as it was read: the elements around it that look set aside, outermost first, and if it is in an article."""

    block: Block
    asides: tuple[int, ...]
    article: bool


def _wrappers(found: list[Found]) -> set[int]:
    """Elements that look set aside but hold the article or, on a page without one, most of the text besides links."""
    wrappers: set[int] = set()
    articles = [f for f in found if f.article]
    counted = articles or found
    if articles and not all(f.asides for f in articles):
        return wrappers
    sizes = [max(len(f.block.text) - f.block.linked, 0) for f in counted]
    while True:
        held: dict[int, int] = {}
        for f, size in zip(counted, sizes, strict=True):
            outermost = next((a for a in f.asides if a not in wrappers), None)
            if outermost is not None:
                held[outermost] = held.get(outermost, 0) + size
            elif articles:
                # An article is in the open: what else looks set aside, such as comments, is.
                return wrappers
        most = max(held, key=held.__getitem__, default=None)
        if most is None or 2 * held[most] <= sum(sizes):
            return wrappers
        wrappers.add(most)


def read_page(page: str) -> tuple[list[Block], dict[str, int]]:
    """The text blocks of a page and how often each element path occurs."""
    found: list[Found] = []
    paths: dict[str, int] = {}
    # Name, path, the elements from the root to this one that look set aside, and whether one is an article.
    stack: list[tuple[str, str, tuple[int, ...], bool]] = []
    open_names: Counter[str] = Counter()
    asides = 0
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, path, around, article = stack[-1] if stack else ("", "", (), False)
            found.append(Found(Block(path, bool(around), text, linked), around, article))
        parts.clear()
        linked = 0

    def end_element() -> str:
        name = stack.pop()[0]
        open_names[name] -= 1
        return name

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        between = page[at : tag.start() if tag else len(page)]
        parts.append(between)
        linked += len(between) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            continue
        if name == "br":
            parts.append(" ")
            continue
        end_block()
        if name in VOID:
            continue
        if closing:
            if open_names[name]:
                while end_element() != name:
                    pass
                links = 0
            continue
        if stack and stack[-1][0] == "p":
            end_element()
        while stack and stack[-1][0] in ENDED_BY.get(name, ()):
            end_element()
        named = " ".join(sorted({b or c or d for _, b, c, d in NAMED.findall(tag[3])}))
        _, path, around, in_article = stack[-1] if stack else ("", "", (), False)
        own = (name in ASIDE and not (name == "header" and in_article)) or (
            name not in ARTICLE and name not in ("html", "body") and bool(ASIDE_NAMES.search(named))
        )
        if len(stack) < MOST_LEVELS:
            path = f"{path}/{name}" + (f"[{named}]" if named and name not in ("html", "body") else "")
            paths[path] = paths.get(path, 0) + 1
        if own and len(around) < MOST_ASIDES:
            asides += 1
            around = (*around, asides)
        stack.append((name, path, around, in_article or name in ARTICLE))
        open_names[name] += 1
    end_block()
    wrappers = _wrappers(found)
    if not wrappers:
        return [f.block for f in found], paths
    return [f.block._replace(aside=not wrappers.issuperset(f.asides)) for f in found], paths


def _constant(block: Block) -> str:
    return f"={xxh64_intdigest((block.path + chr(0) + block.text).encode('utf-8', 'replace')):016x}"


def _tokens(pages: DataFrame) -> DataFrame:
    """(host, page, token, times, chars, linked): the elements and texts of each page; the empty token is the page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            rows: list[tuple] = []
            for host, page, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks, paths = read_page(source or "")
                sizes: dict[str, list[int]] = {}
                for block in blocks:
                    token = _constant(block)
                    paths[token] = paths.get(token, 0) + 1
                    if block.aside:
                        continue
                    steps = block.path.split("/")
                    for i in range(1, len(steps) + 1):
                        size = sizes.setdefault("/".join(steps[:i]), [0, 0])
                        size[0] += len(block.text)
                        size[1] += block.linked
                rows.append((host, page, "", 1, *sizes.get("", (0, 0))))
                rows += [(host, page, token, n, *sizes.get(token, (0, 0))) for token, n in paths.items()]
            names = ["host", "page", "token", "times", "chars", "linked"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    fields = "host string, page bigint, token string, times int, chars bigint, linked bigint"
    return pages.select("_host", "_page", "html").mapInArrow(run, fields)


def host_templates(tokens: DataFrame) -> DataFrame:
    """(host, articles, slots, menus, constants): the template of each host, one row per host.

    ``articles`` are the slots that are article elements; ``slots`` and ``menus`` are all others.
    """
    # Tokens with equal occurrence vectors have equal sums of digests of (page, times), also when pages are repeated.
    digest = F.xxhash64("page", "times")
    halves = [F.sum(digest.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(digest, 32))]
    found = tokens.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("times").alias("times"),
        F.struct(*halves).alias("vector"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    found = stage(found)
    plain = F.col("chars") - F.col("linked")
    whole = found.where("token = ''").select("host", F.col("pages").alias("all_pages"), plain.alias("all_plain"))
    share = F.col("pages") / F.col("all_pages")
    # At most some tokens of a page are on so many pages, so a host's valid classes fit in one task.
    valid = found.where("token != ''").join(whole, "host").where(share >= LEAST_SHARE)
    constant = F.col("token").startswith("=")
    element = ~constant & (F.col("times") == 1)
    framed = F.max(element).over(Window.partitionBy("host", "pages", "vector"))
    text = constant & (F.col("pages") >= LEAST_PAGES) & (framed | (share >= LEAST_TEXT_SHARE))
    # What holds most of the text besides links is no menu, however many links are around it.
    menu = (F.col("linked") >= MENU_LINKS * F.col("chars")) & (2 * plain <= F.col("all_plain"))
    article = F.col("token").rlike(r"/(article|main)(\[[^/]*\])?$")
    kind = (
        F.when(text, "constants")
        .when(element & (F.col("chars") > 0), F.when(menu, "menus").when(article, "articles").otherwise("slots"))
    )
    return valid.select("host", "token", kind.alias("kind")).groupBy("host").agg(
        *(F.collect_set(F.when(F.col("kind") == k, F.col("token"))).alias(k) for k in TEMPLATE)
    )


def _in_menu(path: str, slots: frozenset[str], menus: frozenset[str]) -> bool:
    """Whether the innermost slot around a path is a menu."""
    while path and path not in slots:
        if path in menus:
            return True
        path = path.rpartition("/")[0]
    return False


def main_text(
    page: str | None, articles: list[str], slots: frozenset[str], menus: frozenset[str], constants: frozenset[str]
) -> str:
    """The text of a page's slots."""
    blocks = [b for b in read_page(page or "")[0] if not b.aside]
    chosen = [b for b in blocks if any(b.path == s or b.path.startswith(s + "/") for s in articles)]
    if not chosen:
        chosen = [b for b in blocks if any(re.split(r"[\[ ]", step)[0] in ARTICLE for step in b.path.split("/"))]
    if not chosen:
        own = [b for b in blocks if not _in_menu(b.path, slots, menus)]
        chosen = [b for b in own if not constants or _constant(b) not in constants] or own or blocks
    return " ".join(b.text for b in chosen)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to pages (page_id, url, html, ...)."""
    pages = pages.drop("text", "n_chars")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    known = pages.withColumn("_host", host)
    keyed = known.withColumn("_page", F.xxhash64("page_id", "url"))
    templates = stage(host_templates(_tokens(keyed)).select(F.col("host").alias("_host"), F.struct(*TEMPLATE).alias("_template")))
    joined = known.join(broadcast_if_small(templates), "_host", "left")

    def run(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for source, articles, *others in columns:
            yield pa.array(
                [
                    main_text(a.as_py(), b.as_py() or [], *(frozenset(x.as_py() or ()) for x in rest))
                    for a, b, *rest in zip(source, articles, *others, strict=True)
                ],
                pa.string(),
            )

    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    text = F.arrow_udf(run, "string").asNondeterministic()("html", *[F.col(f"_template.{part}") for part in TEMPLATE])
    return joined.withColumn("text", text).select(*pages.columns, "text", F.length("text").cast("bigint").alias("n_chars"))
