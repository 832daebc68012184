"""Column expressions that extract the host and site section from a URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of `url` without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def url_section(url: Column | str) -> Column:
    """Return the first directory in the path of `url`, or an empty string if there is none."""
    return F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^/?#]*)/", 1)
