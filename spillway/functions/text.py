"""Text expressions: lossy UTF-8 decoding, URL decoding, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spillway.functions.numbers import as_column


def decode_lossy(raw: Column | str) -> Column:
    """Bytes -> text as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(as_column(raw).cast("string"))


def url_decode(c: Column | str) -> Column:
    """URL-decode ('+' is a space, %XX a byte); text that is not valid encoding is kept."""
    col = as_column(c)
    return F.coalesce(F.try_url_decode(col), col)


# Characters escaped in HTML text and attributes, in the order they must be replaced
# (ampersand first, so that the entities added later are not escaped again).
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(c: Column | str) -> Column:
    """Escape text for safe use inside HTML."""
    col = as_column(c)
    for ch, entity in HTML_ESCAPES:
        col = F.replace(col, F.lit(ch), F.lit(entity))
    return col


def utf8_bytes(c: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(as_column(c))
