"""URL canonicalisation: map URLs that a browser resolves to the same page to a single form."""

from __future__ import annotations

import socket
import unicodedata
from contextlib import suppress
from urllib.parse import quote, unquote, unquote_to_bytes

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.core.workers import text_udf

# Matches an optional scheme and userinfo, the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = r"^\s*+(?:(?:[a-zA-Z][\w+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?+(/[^?#]*+)?(?:[?#]|\s*$)"
# Punctuation allowed in a path without percent-encoding.
_PATH_SAFE_CHARS = "~!$&'()*+,;=:@"
# Matches an already canonical host and path: an ASCII hostname with no percent-encoded, empty or dot segments.
_CANONICAL_SITE_PATTERN = (
    rf"^([\w-]+\.)*[a-z][\w-]*(/[\w{_PATH_SAFE_CHARS}-][\w.{_PATH_SAFE_CHARS}-]*)*/?$"
)
MAX_LABEL_LENGTH = 63


def extract_host(url: Column) -> Column:
    """Return a URL's raw host, lowercased and without trailing dots, or an empty string if it has no host."""
    return F.rtrim(F.lower(_extract_url_part(url, 1)), F.lit("."))


def canonicalise_url(spark: SparkSession, url: Column) -> Column:
    """Return a URL's host and non-empty path segments joined by slashes, or null if it has no host.

    Normalises percent-encoding, resolves ``.`` and ``..``, and converts non-ASCII hosts to Punycode and numeric
    hosts to dotted-quad notation. Only the few URLs that need these changes are processed row by row.
    """

    def canonicalise_batch(sites: pa.Array) -> pa.Array:
        is_noncanonical = pc.invert(
            pc.match_substring_regex(sites, _CANONICAL_SITE_PATTERN)
        ).fill_null(False)
        canonicalised = pa.array(
            map(_canonicalise_site, sites.filter(is_noncanonical).to_pylist()),
            sites.type,
        )
        return pc.replace_with_mask(
            pc.ascii_rtrim(sites, "/"), is_noncanonical, canonicalised
        )

    raw_site = F.concat(
        F.nullif(extract_host(url), F.lit("")), F.rtrim(_extract_url_part(url, 2))
    )
    return text_udf(spark, canonicalise_batch, pa.string())(raw_site)


def _extract_url_part(url: Column, group_index: int) -> Column:
    # Browsers treat backslashes as slashes and ignore tabs and line breaks.
    return F.regexp_extract(
        F.translate(url, "\\\t\n\r", "/"), _URL_PATTERN, group_index
    )


def _canonicalise_site(site: str) -> str | None:
    raw_host, *segments = site.split("/")
    path: list[str] = []
    for segment in map(unquote_to_bytes, segments):
        if segment == b"..":
            del path[-1:]
        elif segment != b".":
            path.append(quote(segment, safe=_PATH_SAFE_CHARS))
    host = _canonicalise_host(raw_host)
    return "/".join([host, *filter(None, path)]) if host else None


def _canonicalise_host(host: str) -> str:
    normalised = (
        unicodedata.normalize("NFKC", unquote(host))
        .lower()
        .replace("。", ".")
        .replace("/", "%2f")
        .rstrip(".")
    )
    with suppress(OSError, ValueError):
        return socket.inet_ntoa(socket.inet_aton(normalised))
    return ".".join(
        (
            label
            if label.isascii() or len(label) > MAX_LABEL_LENGTH
            else f"xn--{label.encode('punycode').decode()}"
        )
        for label in normalised.split(".")
    )
