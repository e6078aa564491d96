"""Text expressions: casing, exact list splitting, links and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize(c) -> Column:
    """First character upper case, the rest lower case ('aPARTMENT' -> 'Apartment')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def strip_capitalize(c) -> Column:
    """Trim surrounding white space, then :func:`capitalize`."""
    return capitalize(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def is_blank(c) -> Column:
    """Null-safe test for an empty or all-white-space string (null stays null)."""
    return F.regexp_like(_col(c), F.lit(r"^\s*$"))


def blank_to_null(c) -> Column:
    """Empty or all-white-space strings become null."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def split_exact(c, sep: str = "|") -> Column:
    """Split on a literal separator into distinct, non-empty values; null gives an empty list.

    Values are taken exactly: no trimming and no case change.
    """
    parts = F.split(_col(c), _regex_quote(sep))
    return F.coalesce(
        F.array_distinct(F.filter(parts, lambda x: x != F.lit(""))),
        F.array().cast("array<string>"),
    )


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


URL_PATTERN = r"https?://\S+"


def mask_urls(c, token: str = "urlplaceholder") -> Column:
    """Replace every http or https URL (up to the next white space) by ``token``."""
    return F.regexp_replace(_col(c), URL_PATTERN, token)


# First '<a' start tag (tag name in either case, then white space or '>'), its text up to the next '</a>'.
LINK_PATTERN = r"(?s)<[aA](\s[^>]*)?>(.*?)</a>"
HREF_PATTERN = r'(?i)(?:^|\s)href\s*=\s*"([^"]*)"'


def first_link_label(c) -> Column:
    """Text between the first ``<a ...>`` start tag and the next ``</a>``, unchanged; null if there is none."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(LINK_PATTERN)), F.regexp_extract(c, LINK_PATTERN, 2))


def first_link_href(c) -> Column:
    """Double-quoted ``href`` value in that first start tag; null if absent."""
    c = _col(c)
    attrs = F.regexp_extract(c, LINK_PATTERN, 1)
    return F.when(F.regexp_like(c, F.lit(LINK_PATTERN)) & F.regexp_like(attrs, F.lit(HREF_PATTERN)),
                  F.regexp_extract(attrs, HREF_PATTERN, 1))
