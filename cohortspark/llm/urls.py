"""Column expressions for parsing URLs and extracting a page's canonical and redirect targets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched only so that they are skipped; the group captures a link or meta tag.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased; empty without ``://``."""
    return translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Return the text between the host and ``?`` or ``#``; empty without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host to identify the page. Return null if there is no host."""
    return when(
        _extract_url_part(url, 1) != "",
        concat(
            lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
        ),
    )


def extract_alias_references(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href"))
        raw_target = raw_target.when(
            is_refresh,
            regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )
        return nullif(
            replace(btrim(raw_target, lit(" \t\r\n")), lit("&amp;"), lit("&")), lit("")
        )

    return F.filter(
        transform(regexp_extract_all(html, lit(_HEAD_TAGS_PATTERN), 1), extract_target),
        isnotnull,
    )


def resolve_reference(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the normalized URL ``base``. Return null if the result is not a web URL."""
    site_root = concat(lit("://"), extract_host(base))
    base_dir = regexp_replace(extract_path(base), r"\A(.*/)?[^/]*\z", "$1")
    absolute_url = (
        when(reference.rlike("(?i)^https?://"), reference)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), lit(None))
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(site_root, reference))
        .when(
            reference.startswith("?"), concat(site_root, extract_path(base), reference)
        )
        .when(reference.startswith("#"), base)
        .otherwise(
            concat(site_root, when(base_dir == "", "/").otherwise(base_dir), reference)
        )
    )
    return transform(array(absolute_url), _remove_dot_segments)[0]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(
        _extract_url_part(url, 1) != "",
        concat(lit("://"), extract_host(url), path, _extract_url_part(url, 3)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, """^["']""", "")
