"""Column expressions used across jobs.  All are native Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host suffix of the wiki sites; the short site name is the host without it.
WIKI_HOST_SUFFIX = ".wikihub.example"
# Image formats recognised in a URL, tested in this order.
IMAGE_FORMATS = ("png", "jpg", "jpeg", "bmp")


def trailing_window(week: Column, wb: str, weeks: int) -> Column:
    """week between wb - 7 * (weeks - 1) days and wb, both inclusive."""
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    end = F.to_date(F.lit(wb))
    return week.between(F.date_sub(end, 7 * (weeks - 1)), end)


#: Scheme, user name and host, then the path up to a query or fragment.  As browsers
#: do, this accepts spaces, bars, quotes, bad escapes and underscores in hosts.
URL_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def _url_part(url: Column, group: int) -> Column:
    return F.nullif(F.regexp_extract(url, URL_PARTS, group), F.lit(""))


def url_host_as_written(url: Column) -> Column:
    """Host of a URL in its own case, NULL when it has none."""
    return _url_part(url, 1)


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, NULL when it has none."""
    return F.lower(url_host_as_written(url))


def url_path(url: Column) -> Column:
    """Path of a URL that names a host, NULL when it is empty."""
    return _url_part(url, 2)


def url_parameter(url: Column, name: str) -> Column:
    """The first value of a query parameter as it stands in the URL, NULL when absent."""
    pattern = rf"^[^?#]*\?(?:[^#]*?&)??{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def site_name(url: Column, suffix: str = WIKI_HOST_SUFFIX) -> Column:
    """Short wiki site name: the host less the wiki suffix, lower-cased;
    NULL when the host does not end in the suffix."""
    host = url_host(url)
    return F.when(host.endswith(suffix) & (F.length(host) > len(suffix)),
                  F.left(host, F.length(host) - F.lit(len(suffix))))


def image_format(url: Column) -> Column:
    """First of png, jpg, jpeg, bmp found after a dot anywhere in the URL,
    ignoring case; NULL otherwise."""
    lowered = F.lower(url)
    out = F.lit(None).cast("string")
    for fmt in reversed(IMAGE_FORMATS):
        out = F.when(lowered.contains(f".{fmt}"), F.lit(fmt)).otherwise(out)
    return out


def full_size_url(src: Column) -> Column:
    """Thumbnail to full size: the longest text from the first 'latest/' to
    the last '?cb' becomes 'latest/?cb'."""
    return F.regexp_replace(src, r"latest/.*\?cb", "latest/?cb")


def link_kind(dst: Column) -> Column:
    """'category' for category links, NULL for file links (to be dropped)
    and for empty links, else 'page'.  Case-sensitive."""
    return (F.when(dst.isNull() | (dst == ""), F.lit(None))
            .when(dst.contains("Category:"), F.lit("category"))
            .when(dst.contains("File:"), F.lit(None))
            .otherwise(F.lit("page")))


def snake_case_name(name: str) -> str:
    """An underscore before every capital that is not the first character,
    then lower case, then each double underscore read as one:
    'ClientId' -> 'client_id', 'First_Name' -> 'first_name',
    'ClientID' -> 'client_i_d'."""
    out = []
    for i, ch in enumerate(name):
        if i > 0 and ch.isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("__", "_")
