"""Main text of web pages: page furniture goes by its markup, and by recurring on many pages of its host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.session import materialize

#: The share of a host's different pages, and their least number, on which a subtree stands that is part of the site's template.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.3, 5
#: The share of a page's text that ``article`` and ``main`` elements must hold to be its main text.
MAIN_SHARE = 0.2

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|signup|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|respond|related|share|sharing|social|popup|modal)"
    r"(?:$|[\s_-])", re.I)
COMMENT = re.compile(r"(?:^|\s)(?:div-)?comment(?:-body|-\d+)?(?:$|\s)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe template svg".split())
DROPPED = RAW | frozenset("head nav footer aside button select dialog menu object canvas".split())
MAIN = frozenset(("article", "main"))
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd".split())
BLOCK = TEXT | MAIN | frozenset("""html body div section header footer nav aside form ul ol dl table thead tbody tfoot tr caption
    figure figcaption address details summary fieldset hr center""".split())
#: Inline elements never count as parts of a template.
COUNTED = BLOCK - MAIN - {"html", "body", "hr"}


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether an element is not shown, or has a role beside the text."""
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or attributes.get("role", "").lower() in ROLES or bool(UNSEEN.search(attributes.get("style", ""))))


def page_blocks(page: str) -> tuple[list[str], list[list[int]]]:
    """The text blocks of a page that its markup does not rule out, and for each the subtrees that it stands in.

    If ``article`` and ``main`` elements hold a good part of the text, only what is inside them stays.  Subtrees are hashes of their
    markup.  Inside an article, paragraphs and other text elements are no template even if they recur.

    A form, or an element that only its class or id names as furniture, stays if it holds an article or most of the
    page's text.
    """
    blocks: list[tuple[list[tuple[str, int]], bool, list[int]]] = []  # pieces of text, each with its doubtful element
    stack: list[tuple[str, int, int, bool, int]] = []  # tag, start, blocks before it, whether it is dropped, doubt around it
    text: list[tuple[str, int]] = []
    doubtful: list[list[int]] = [[-1, 0, 0]]  # the element around it, its characters, articles in it; first the page
    at = inside = dropped = doubt = 0

    def add(piece: str) -> None:
        text.append((piece, doubt))
        doubtful[doubt][1] += len(piece.strip())

    def flush() -> None:
        nonlocal text
        if any(piece and not piece.isspace() for piece, _ in text):
            blocks.append((text, inside > 0, []))
        text = []

    def close(depth: int, end: int) -> None:
        nonlocal inside, dropped, doubt
        while len(stack) > depth:
            tag, start, before, gone, around = stack.pop()
            if tag in BLOCK:
                flush()
            if tag in COUNTED and len(blocks) > before and not (inside and tag in TEXT):
                mark = xxhash.xxh64_intdigest(page[start:end].encode("utf-8", "replace")) >> 1
                for block in blocks[before:]:
                    block[2].append(mark)
            inside -= tag in MAIN
            dropped -= gone
            doubt = around

    def depth_of(tags: frozenset[str], until: frozenset[str]) -> int | None:
        for i in reversed(range(len(stack))):
            if stack[i][0] in tags:
                return i
            if stack[i][0] in until:
                return None
        return None

    while found := TAG.search(page, at):
        if not dropped:
            add(page[at:found.start()])
        start, at = found.span()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if closing:
            if (depth := depth_of(frozenset((tag,)), frozenset())) is not None:
                close(depth, at)
            elif tag in BLOCK:
                flush()
            continue
        if tag in RAW and not found[3].endswith("/"):
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BLOCK:
            if (depth := depth_of(frozenset(("p",)), BLOCK - {"p"})) is not None:
                close(depth, start)
            if tag in ("li", "tr") and (depth := depth_of(frozenset((tag,)), frozenset(("ul", "ol", "table")))) is not None:
                close(depth, start)
            flush()
        elif tag in ("br", "td", "th", "option") and not dropped:
            add(" ")
        if tag in VOID or found[3].endswith("/") and tag not in BLOCK:
            continue
        attributes = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(found[3])} if found[3] else {}
        gone = tag in DROPPED or tag == "header" and not inside
        around, named = doubt, None
        if attributes and not gone and tag not in ("html", "body", *MAIN):
            gone, named = is_hidden(attributes), FURNITURE
        elif attributes and tag == "article":
            named = COMMENT
        if not dropped and not gone:
            doubtful[doubt][2] += tag in MAIN
            if tag == "form" or named and any(named.search(attributes.get(name, "")) for name in ("class", "id")):
                doubtful.append([doubt, 0, 0])
                doubt = len(doubtful) - 1
        stack.append((tag, start, len(blocks), gone, around))
        inside += tag in MAIN
        dropped += gone
    if not dropped:
        add(page[at:])
    close(0, len(page))
    flush()
    for around, size, articles in reversed(doubtful[1:]):
        doubtful[around][1] += size
        doubtful[around][2] += articles
    stays = [True]
    for around, size, articles in doubtful[1:]:
        stays.append(stays[around] and (articles > 0 or 2 * size > doubtful[0][1]))
    found_text = [(" ".join(html.unescape("".join([piece for piece, i in pieces if stays[i]])).split()), main, marks)
                  for pieces, main, marks in blocks]
    in_main = sum(len(words) for words, main, _ in found_text if main)
    only_main = in_main > 0 and in_main >= MAIN_SHARE * sum(len(words) for words, _, _ in found_text)
    kept = [(words, marks) for words, main, marks in found_text if words and (main or not only_main)]
    return [words for words, _ in kept], [marks for _, marks in kept]


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each text block and subtree around it, with a hash of the page's whole text as its signature."""
    for pages in batches:
        rows = []
        for page_id, host, page in pages.itertuples(index=False):
            texts, marks = page_blocks(page or "")
            if any(marks):
                signature = xxhash.xxh64_intdigest("\n".join(texts).encode("utf-8", "replace")) >> 1
                rows += [(page_id, host, signature, i, mark) for i, around in enumerate(marks) for mark in around]
        yield pd.DataFrame(rows, columns=["page_id", "host", "signature", "block", "mark"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        yield pd.DataFrame({"page_id": pages["page_id"], "url": pages["url"],
                            "blocks": [page_blocks(page or "")[0] for page in pages["html"]]})


def main_text(pages: DataFrame, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(page_id, url, text, n_chars): the text of each page without menus, notices, adverts and other furniture.

    Elements that their tag, role, class or id marks as furniture go first; a class or id is not enough for one that
    holds an article or most of the text.  Of the rest, subtrees are counted per host over all pages, and those that
    stand on ``template_share`` of its pages (``TEMPLATE_PAGES`` at least) are deleted.  Copies of a page, known by an equal text, count as one, so a text does not go for being copied.

    Blocks are joined by a line end in page order, with single spaces inside.  Null html counts as empty and gives
    an empty text, unclosed and stray tags are tolerated, a page without a url belongs to a nameless host, and
    repeated rows are repeated.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:www\.)?([^/:?#]*)", 1)
    kind = pages.schema["page_id"].dataType.simpleString()
    marks = materialize(pages.select("page_id", host.alias("host"), "html").mapInPandas(
        _marks, f"page_id {kind}, host string, signature long, block int, mark long"))
    size = marks.groupBy("host").agg(F.count_distinct("signature").alias("pages"))
    template = (
        marks.select("host", "mark", "signature").distinct().groupBy("host", "mark").count().where(F.col("count") >= TEMPLATE_PAGES)
        .join(size, "host").where(F.col("count") >= template_share * F.col("pages")).select("host", "mark")
    )
    gone = marks.join(small_side(template), ["host", "mark"]).groupBy("page_id").agg(F.collect_set("block").alias("gone"))
    kept = F.filter("blocks", lambda _, i: F.col("gone").isNull() | ~F.array_contains("gone", i))
    return (
        pages.select("page_id", "url", "html").mapInPandas(_texts, f"page_id {kind}, url string, blocks array<string>")
        .join(small_side(gone), "page_id", "left")
        .select("page_id", "url", F.array_join(kept, "\n").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(table(spark, data_dir, "pages"))
