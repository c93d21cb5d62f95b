"""Column expressions for parsing URLs and extracting a page's alias URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.llm.words import ascii_lower

# Captures link and meta tags; comments and scripts are matched only so that they are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=\s*(?:["'][^"']*\s|["'])?canonical\b)"""
    r""".*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_META_REFRESH_PATTERN = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?[\s\d.]*[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
)


def _part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, from the host to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify the page; null if there is no host."""
    host = extract_host(url)
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(host != "", F.concat(host, path, _part(url, r"://[^?#]*(\?[^#]+)?")))


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    targets = F.transform(
        F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1),
        lambda tag: F.concat(
            _part(tag, _CANONICAL_LINK_PATTERN), _part(tag, _META_REFRESH_PATTERN)
        ),
    )
    non_empty_targets = F.filter(targets, lambda target: target != "")
    return F.transform(
        non_empty_targets, lambda target: F.replace(target, F.lit("&amp;"), F.lit("&"))
    )


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL."""
    origin, base_path = _part(base, r"(?s)^(.*?://[^/?#]*)"), extract_path(base)
    path, query_and_fragment = _part(target, r"^([^?#]*)"), _part(
        target, r"(?s)([?#].*)"
    )
    base_dir = F.regexp_replace(base_path, r"/[^/]*\z", "")
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(_part(base, r"^([^:]*:)"), target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), F.concat(origin, base_path, target))
        .otherwise(
            F.concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.regexp_extract_all(terminated_path, F.lit("/[^/]*"), 0),
        F.lit(""),
        apply_segment,
    )
