"""URL formats for matching glob rules: a leading dot, the host and the path, without scheme, query or fragment.

The leading dot lets ``*.example.org/**`` match both that host and all its subdomains.
"""

from __future__ import annotations

import re
import string
import unicodedata
from contextlib import suppress
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PORT = re.compile(r":[0-9]*\Z")
# Browsers strip tabs and line breaks from a URL and treat backslashes as slashes.
_BROWSER_TRANSLATION = str.maketrans("\\", "/", "\t\n\r")
_MAX_HOST_LENGTH = 253


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host (from the first ``://`` up to ``/``) and the path (up to ``?`` or ``#``)."""
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def as_written(host: str, path: str) -> str:
    """Format the host and path without normalization, for exact-match rules."""
    return f".{host}{path}"


def resolved(host: str, path: str) -> str:
    """Canonicalize the host and path so that equivalent URLs cannot bypass a rule.

    Removes the user info, port and redundant dots, and encodes non-ASCII hosts as IDNA (``xn--``). Percent escapes
    are decoded once. In the path, ``;`` parameters and empty segments are removed, ``.`` and ``..`` are resolved,
    and an empty path becomes ``/``. The result is lowercase, so rules matched against it must be lowercase too.
    """
    authority, _, raw_path = (
        f"{host}{path}".strip().translate(_BROWSER_TRANSLATION).partition("/")
    )
    return f".{_normalize_host(authority)}/{_resolve_path(raw_path)}"


def _normalize_host(authority: str) -> str:
    decoded = unquote(_PORT.sub("", authority.rpartition("@")[2]))
    normalized = (
        unicodedata.normalize("NFKC", decoded)
        .lower()
        .replace("\N{IDEOGRAPHIC FULL STOP}", ".")
    )
    # Re-escape decoded slashes so they do not terminate the host early.
    hostname = ".".join(filter(None, normalized.replace("/", "%2f").split(".")))
    if not hostname.isascii() and len(hostname) <= _MAX_HOST_LENGTH:
        with suppress(UnicodeError):
            return hostname.encode("idna").decode()
    return hostname


def _resolve_path(path: str) -> str:
    segments = [
        segment.partition(";")[0] for segment in unquote(path).lower().split("/")
    ]
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    return "/".join(
        [*resolved_segments, ""]
        if segments[-1] in ("", ".", "..")
        else resolved_segments
    )
