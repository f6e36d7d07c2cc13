"""URL sort keys that keep pages from the same site and directory adjacent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches scheme, user, host, port, path and query. All are optional, so any string yields a key.
_URL = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www[0-9]*+\.)?"
    r"(\[[^\]/?#]*+\]|[^/?#:]*+)(?::(?:80|443)(?![^/?#]))?([^/?#]*+)([^?#]*+)\??([^#]*+)"
)


def host_key(url: Column) -> Column:
    """Return the reversed host, e.g. ``org,example,blog``, without ``www.`` or a default port."""
    labels = F.reverse(F.split(_extract_url_part(url, 1), r"\."))
    return F.concat(F.array_join(labels, ","), _extract_url_part(url, 2))


def path_key(url: Column) -> Column:
    """Return the lowercased path and sorted query, without a trailing slash or fragment."""
    path = F.concat(F.lit("/"), F.btrim(_extract_url_part(url, 3), F.lit("/")))
    query = F.array_join(F.sort_array(F.split(_extract_url_part(url, 4), "&")), "&")
    return F.concat_ws("?", path, F.nullif(query, F.lit("")))


def url_key(url: Column) -> Column:
    """The key of web archives' indexes, like ``org,example)/about?a=1``; ``)/`` for null."""
    return F.concat(host_key(url), F.lit(")"), path_key(url))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.lower(F.trim(F.coalesce(url, F.lit("")))), _URL, group)
