"""Main text of web pages, found by a consensus of each host's pages.

Pages of a host share a template. Every page scores its containers by all text
inside them and votes for the best one's path: tags and classes from the root, with
numbers generalised. The path with most votes on a host is then used on all of
its pages, so a page with little text or a long sidebar is read like the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.session import run_folder
from geostream.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that can stand in a page's head; any other one ends it.
HEAD = frozenset("base head html link meta noscript script style template title".split())
#: A new block ends an open paragraph; an item, row or cell ends the one before it.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SKIPPED = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object select svg template".split())
#: Whole class names, ids and roles (numbers at their end aside) that mark what isn't the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comment-form comment-list comments"
    " comments-area complementary consent contentinfo cookie cookie-banner cookie-consent cookie-notice cookies disqus disqus_thread"
    " footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup"
    " promo promoted related related-posts replies respond share share-buttons sharing sidebar signup site-footer site-header social"
    " social-links sponsor sponsored subscribe toolbar widget widget-area".split()
)
#: These are never the article, however much of the page's text they hold.
NEVER_TEXT = SKIPPED - {"aside", "form", "header"}
NEVER_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comment-form comment-list comments comments-area consent cookie cookie-banner"
    " cookie-consent cookie-notice cookies disqus disqus_thread gdpr replies respond".split()
)
_MARKUP = re.compile(
    r"<!--.*?(?:--\s*>|$)|<(script|style|textarea|title|noscript|xmp)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>",
    re.I | re.S,
)
_ATTRIBUTES = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_END_NUMBER = re.compile(r"[-_]?\d+$")
SHOWN, DOUBTFUL, NEVER = range(3)


def _label(tag: str, attributes: str) -> tuple[str, int]:
    """The generalised name of an element (tag and classes, numbers as #), and whether its text is shown, doubtful or never the article's."""
    found: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTES.findall(attributes):
        found.setdefault(name.lower(), a or b or c)
    marks = {_END_NUMBER.sub("", w.lower()) for k in ("class", "id", "role") for w in found.get(k, "").split()} & SKIPPED_NAMES
    classes = sorted(set(re.sub(r"\d+", "#", found.get("class", "")).split()))
    label = ".".join([tag, *classes])
    if tag in ("html", "body"):
        return label, SHOWN
    if tag in ("main", "h1") or (tag == "article" and not marks & {"comment", "comments", "ad", "ads", "promo", "related"}):
        marks = set()
    if tag in NEVER_TEXT or marks & NEVER_NAMES:
        return label, NEVER
    return label, DOUBTFUL if tag in SKIPPED or marks or "hidden" in found or _UNSEEN.search(found.get("style", "")) else SHOWN


def text_blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Each block of visible text outside of skipped elements, with the path of its container.

    A doubtful element (hidden, or named like a menu or notice) is skipped
    unless it holds most of the page's text, text of links aside: then it is a
    wrapper of the article.
    """
    open_tags: list[tuple[str, str, int]] = []  # tag, label, number of the innermost doubtful element; -1 in what is never text
    around = [0]  # for each doubtful element the one around it; number 0 is the page
    sizes = [0]  # text of each, without links and without the doubtful elements in it
    blocks: list[tuple[list[tuple[str, int]], tuple[str, ...]]] = []
    parts: list[tuple[str, int]] = []
    at = 0

    def block() -> None:
        if any(not t.isspace() for t, _ in parts):
            last = max((i for i, t in enumerate(open_tags) if t[0] in CONTAINERS), default=-1)
            blocks.append((parts.copy(), tuple(label for tag, label, _ in open_tags[: last + 1] if tag in CONTAINERS)))
        parts.clear()

    def add(text: str) -> None:
        where = open_tags[-1][2] if open_tags else 0
        if text and where >= 0:
            parts.append((text, where))
            if not any(t[0] == "a" for t in open_tags):
                sizes[where] += len(text.strip())

    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCKS:
            block()
        if m[2]:  # an end tag closes the last element of its name, unless a table cell is in between
            k = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), -1)
            if k >= 0:
                del open_tags[k:]
            continue
        if tag not in HEAD:
            head = next((i for i, t in enumerate(open_tags) if t[0] == "head"), -1)
            if head >= 0:
                del open_tags[head:]
        ends = SIBLINGS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in ends:
                del open_tags[i:]
                break
            if open_tags[i][0] in BLOCKS:
                break
        if tag not in VOID and not m[4].endswith("/"):
            label, kind = _label(tag, m[4])
            where = open_tags[-1][2] if open_tags else 0
            if kind == NEVER:
                where = -1
            elif kind == DOUBTFUL and where >= 0:
                around.append(where)
                sizes.append(0)
                where = len(around) - 1
            open_tags.append((tag, label, where))
    add(page[at:])
    block()

    for k in range(len(around) - 1, 0, -1):
        sizes[around[k]] += sizes[k]
    shown = [True]
    for k in range(1, len(around)):
        shown.append(shown[around[k]] and 2 * sizes[k] > sizes[0])
    found = ((" ".join(unescape("".join(t for t, k in own if shown[k])).split()), path) for own, path in blocks)
    return [(text, path) for text, path in found if text]


def best_path(blocks: list[tuple[str, tuple[str, ...]]]) -> tuple[str, ...]:
    """The path of the lowest container with all of the text; an article or main part around most text comes before it."""
    own: dict[tuple[str, ...], int] = {}
    for text, path in blocks:
        own[path] = own.get(path, 0) + len(text)
    most = max(own, key=lambda p: (own[p], p), default=())
    for kind in ("article", "main"):
        for i, label in enumerate(most):
            if label.split(".")[0] == kind:
                return most[: i + 1]
    held: dict[tuple[str, ...], int] = {}  # with all containers inside
    for path, n in own.items():
        for i in range(len(path) + 1):
            held[path[:i]] = held.get(path[:i], 0) + n
    return max((p for p, n in held.items() if n == held[()]), key=len, default=())


def text_below(blocks: list[tuple[str, tuple[str, ...]]], path: tuple[str, ...]) -> str:
    """The blocks in all containers with this path, one line each."""
    return "\n".join(t for t, p in blocks if p[: len(path)] == path)


def container_vote(html: Column) -> Column:
    """A struct of the path (labels joined by spaces, which none of them has) and the ``chars`` of the best container of each whole page; null for pages without text."""

    @F.arrow_udf("struct<path:string,chars:bigint>")
    def vote(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = []
            for page in part:
                blocks = text_blocks(page.as_py() or "")
                path = best_path(blocks)
                found.append({"path": " ".join(path), "chars": len(text_below(blocks, path))} if path else None)
            yield pa.array(found, pa.struct([("path", pa.string()), ("chars", pa.int64())]))

    return vote(html)


def text_at(html: Column, path: Column, usual: Column) -> Column:
    """The text of all containers of each page with the given path.

    A page that has little there, under half of the ``usual`` length and under
    half of its own text, isn't like its host's others: its own best container counts.
    """

    @F.arrow_udf("string")
    def extract(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, paths, lengths in parts:
            found = []
            for page, wanted, length in zip(pages, paths, lengths):
                blocks = text_blocks(page.as_py() or "")
                text = text_below(blocks, tuple((wanted.as_py() or "").split(" ")))
                if not text or 2 * len(text) < min(length.as_py() or 0, sum(len(t) for t, _ in blocks)):
                    text = text_below(blocks, best_path(blocks))
                found.append(text)
            yield pa.array(found, pa.string())

    return extract(html, path, usual)


def extract_text(pages: DataFrame, column: str = "text", url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in ``column`` (empty if there is none).

    Blocks come in page order, one line each, with character references decoded
    and white space made single. Pages without a url count as one host. A column
    that has the new one's name gives way to it.
    """
    host, path, votes, usual = (free_name(pages, x) for x in ("host", "path", "votes", "usual"))
    own_host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.withColumn(host, own_host)
    voted = rows.select(host, container_vote(F.col(html)).alias(path)).where(F.col(path).isNotNull()).select(host, f"{path}.*")
    counted = voted.groupBy(host, "path").agg(F.count(F.lit(1)).alias(votes), F.percentile_approx("chars", 0.5).alias(usual))
    best = F.min_by(F.struct(F.col("path").alias(path), usual), F.struct(-F.col(votes), "path"))
    winners = counted.groupBy(host).agg(best.alias("best")).select(host, "best.*")
    # One row for each host. Read from a file its size is known, so Spark sends it to the pages instead of dealing them by host.
    found = f"{run_folder(pages.sparkSession, 'host-paths')}/paths"
    winners.write.parquet(found)
    winners = pages.sparkSession.read.parquet(found)
    return rows.join(winners, host, "left").withColumn(column, text_at(F.col(html), F.col(path), F.col(usual))).drop(host, path, usual)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
