"""Helpers for splitting export lines and normalising product codes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The content of a quoted field, where quotes are escaped by doubling.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A tab and the following field. A quoted field may contain tabs; if unterminated, it runs to the end of the line.
_FIELD_PATTERN = rf'\t *+((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^\t]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def split_fields(line: Column, quoting: Column) -> Column:
    """Split a tab-separated line into fields. Double quotes enclose a field only where `quoting` is true."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(
        quoting & line.contains('"'), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(line, "\t"))


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def field_at(fields: Column | str, index: Column | str) -> Column:
    """Return the left-trimmed field at the zero-based `index`, or null if it is empty or missing."""
    return F.nullif(F.ltrim(F.get(fields, index)), F.lit(""))


def normal_form(material: Column) -> Column:
    """Normalise a product code by removing spreadsheet and data-entry artefacts.

    Removes spaces and hyphens, upper-cases a-z, then strips one trailing `.0` and all leading zeros.
    """
    cleaned = F.translate(
        material, string.ascii_lowercase + " -", string.ascii_uppercase
    )
    return F.regexp_replace(cleaned, r"^0+|\.0\z", "")
