"""Canonicalize URLs so that those a web archive treats as the same page compare equal."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from lanemeter.llm.corpus import let

# Matches scheme, userinfo, host, port, path and query; a fragment may follow.
_URL = r"(?i)^[\s<]*(https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s>]+)(?::(\d*))?([^?#>]*)\??([^#>]*)"
# Tracking and session query parameters that do not affect page content.
_TRACKING = r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid|jsessionid|phpsessid)(?:=|$)"
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def canonical_url(url: Column | str) -> Column:
    """Return the normalized host, path and query of an HTTP(S) URL, or null for other input.

    Strips the scheme, userinfo, `www.`, default port, fragment and tracking parameters. Lowercases
    the host, resolves dot segments, normalizes percent-encoding and sorts the query parameters.
    """
    # No component can contain `#`, so use it as a delimiter to extract them all in one match.
    parts = split(regexp_replace(url, f"{_URL}(?s:.*)|^(?s:.*)", "$1#$2#$3#$4#$5"), "#")
    return let(parts, _rebuild_url)


def _rebuild_url(url: Column) -> Column:
    scheme, host, port, path, query = (url[n] for n in range(5))
    normalized_host = regexp_replace(lower(host), r"^www\d*\.|\.$", "")
    default_port = when(lower(scheme) == "http", "80").otherwise("443")
    all_params = array_remove(split(_normalize_percent_encoding(query), "&"), "")
    content_params = F.filter(all_params, lambda param: ~param.rlike(_TRACKING))
    parts = [
        normalized_host,
        _prefix_if_nonempty(":", nullif(port, default_port)),
        lit("/"),
        _remove_dot_segments(_normalize_percent_encoding(trim(path))),
        _prefix_if_nonempty("?", array_join(sort_array(content_params), "&")),
    ]
    return when(host != "", concat_ws("", *parts))


def _prefix_if_nonempty(prefix: str, part: Column) -> Column:
    return let(part, lambda text: when(text != "", concat(lit(prefix), text)))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        escape = upper(substring(token, 1, 3))
        rest = substr(token, lit(4))
        is_unreserved = escape.isin(
            [f"%{ord(character):02X}" for character in _UNRESERVED]
        )
        head = when(
            is_unreserved, unhex(substring(token, 2, 2)).cast("string")
        ).otherwise(escape)
        return when(token.rlike(r"^%\p{XDigit}{2}"), concat(head, rest)).otherwise(
            token
        )

    tokens = transform(split(text, "(?=%)"), normalize_token)
    return when(text.contains("%"), array_join(tokens, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments and strip the leading slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    relative_path = substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2))
    empty_array = array().cast("array<string>")
    resolved = array_join(
        aggregate(split(relative_path, "/"), empty_array, apply_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(substr(path, lit(2)))
