"""URL parsing with regular expressions, because ``parse_url`` rejects the unescaped ``%`` in real-world links."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.expressions import let_bind
from ludex.functions.text import (
    ASCII_WHITE_SPACE,
    DIGITS,
    LETTERS,
    empty_to_null,
    null_to_empty,
    strip,
)

_SCHEME = f"[{LETTERS}][{LETTERS}{DIGITS}+.-]*+:"
_ORIGIN = rf"\A(?:{_SCHEME})?+(?://[^/?#]*+)?+"
# Groups: origin, path, query with fragment.
_PARTS = rf"(?s)({_ORIGIN})([^?#]*+)(.*)"
# Groups: scheme, slashes with userinfo, host, everything after the host.
_AUTHORITY = rf"(?s)\A({_SCHEME})?+(?:(//(?:[^/?#]*@)?)(\[[^\]/?#]*+\]|[^:/?#]*+))?(.*)"
_LOWER_CASE_ORIGIN = rf"\Ahttps?://[{ascii_lowercase}{DIGITS}.:-]*+(?:/|\z)"


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986. Return ``base`` if ``href`` is blank."""

    def resolve(reference: Column) -> Column:
        origin = F.regexp_extract(base, _ORIGIN, 0)
        absolute_url = (
            F.when(reference.rlike(rf"\A{_SCHEME}"), reference)
            .when(
                reference.startswith("//"),
                F.concat(F.regexp_extract(base, rf"\A{_SCHEME}", 0), reference),
            )
            .when(reference.startswith("/"), F.concat(origin, reference))
            .otherwise(F.concat(origin, _folder(base, origin), reference))
        )
        without_fragment = F.substring_index(base, "#", 1)
        return (
            F.when(reference == "", base)
            .when(reference.startswith("#"), F.concat(without_fragment, reference))
            .when(
                reference.startswith("?"),
                F.concat(F.substring_index(without_fragment, "?", 1), reference),
            )
            .otherwise(let_bind(absolute_url, _remove_dot_segments))
        )

    is_resolved = (
        href.startswith("https://")
        & ~href.contains("/.")
        & (F.substring(href, -1, 1) > " ")
    )
    return F.when(is_resolved, href).otherwise(
        let_bind(strip(null_to_empty(href), ASCII_WHITE_SPACE), resolve)
    )


def _folder(url: Column, origin: Column) -> Column:
    path = F.regexp_extract(url, _PARTS, 2)
    return F.when((path == "") & origin.contains("//"), "/").otherwise(
        F.regexp_extract(path, r"(?s)\A.*/", 0)
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(
                segment == "/..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .otherwise(F.concat(acc, F.array(segment)))
        )

    origin, path, suffix = (F.regexp_extract(url, _PARTS, group) for group in (1, 2, 3))
    path = F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(path, F.lit("/[^/]*|[^/]+"), 0)
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    may_have_dot_segments = url.contains("/.") | url.contains(":.")
    return F.when(
        may_have_dot_segments,
        F.concat(origin, F.array_join(resolved_segments, ""), suffix),
    ).otherwise(url)


def canonical_url(url: Column) -> Column:
    """Canonicalize a request URL: lowercase the scheme and host, sort query parameters and drop the fragment."""
    request_url = F.substring_index(url, "#", 1)
    base_url = F.substring_index(request_url, "?", 1)
    scheme, userinfo, host, suffix = (
        F.regexp_extract(base_url, _AUTHORITY, group) for group in (1, 2, 3, 4)
    )
    normalized_base = F.when(base_url.rlike(_LOWER_CASE_ORIGIN), base_url).otherwise(
        F.concat(F.lower(scheme), userinfo, F.lower(host), suffix)
    )
    params = F.array_remove(
        F.split(F.substr(request_url, F.length(base_url) + 2), "&"), ""
    )
    query = F.concat(F.lit("?"), F.array_join(F.sort_array(params), "&"))
    return F.concat(
        normalized_base,
        F.when(request_url.rlike(r"\A[^?]*+\?&*+[^&]"), query).otherwise(""),
    )


def url_host(url: Column) -> Column:
    """Return the lowercase host without userinfo or port, or null if there is none."""
    return empty_to_null(F.lower(F.regexp_extract(url, _AUTHORITY, 3)))


def path_and_query(source_key: Column) -> Column:
    """Return the path and query of a canonical URL, using ``/`` for an empty path."""
    return F.concat(
        F.lit("/"), F.regexp_extract(source_key, rf"(?s){_ORIGIN}/?+(.*)", 1)
    )


def app_number(url: Column) -> Column:
    """Extract the numeric ID after ``/app/``, or null if absent. The ID is stable when a title is renamed."""
    return empty_to_null(F.regexp_extract(url, "/app/([0-9]+)", 1))
