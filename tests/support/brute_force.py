"""Row-by-row reference implementations of the business rules in plain Python."""

import codecs
import csv
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import Decimal

from tests.support.export_samples import HEADERS

_INTEGER_COLUMNS = {"Delivery", "Ship-to", "Dlv.qty", "Reference", "Quantity"}


def parse_number(text):
    text = (text or "").strip(" ")
    return (
        Decimal(text) if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,3})?", text) else None
    )


@dataclass
class ParsedExport:
    status: str = "ok"
    rows: list = field(default_factory=list)
    lines: Counter = field(default_factory=Counter)
    stated_total: int | None = None


def split_lines(text):
    lines = re.split("\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def parse_export(folder, content):
    try:
        if content[:2] not in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
            return ParsedExport("unreadable")
        lines = split_lines(content.decode("utf-16"))
    except UnicodeDecodeError:
        return ParsedExport("unreadable")

    def split_fields(line):
        quoting = csv.QUOTE_NONE if folder == "Stock_LX03" else csv.QUOTE_MINIMAL
        raw_fields = next(
            csv.reader([line], "excel-tab", skipinitialspace=True, quoting=quoting)
        )
        return [value.lstrip(" ") or None for value in raw_fields]

    required_columns = HEADERS[folder]
    header_index = 4 if folder == "Stock_LX03" else 3
    header = split_fields(lines[header_index]) if len(lines) > header_index else []
    if not set(required_columns) <= set(header):
        return ParsedExport("missing_column")

    def extract_required_fields(line):
        values = split_fields(line) + [None] * len(header)
        return [values[header.index(name)] for name in required_columns]

    result = ParsedExport()
    body = lines[header_index + 2 :]
    if folder == "Despatch" and body:
        total = parse_number(extract_required_fields(body[-1])[-1])
        result.stated_total, body = None if total is None else int(total), body[:-2]
    result.lines["frame"] = len(lines) - len(body)
    for line in body:
        values = extract_required_fields(line)
        if not line.strip(" \t"):
            result.lines["blank"] += 1
        elif values == required_columns:
            result.lines["repeated_header"] += 1
        elif None in values:
            result.lines["incomplete"] += 1
        else:
            result.lines["data"] += 1
            result.rows.append(tuple(map(_cast_field, required_columns, values)))
    if folder != "Stock_LX03" and any(None in row for row in result.rows):
        result.status, result.rows = "bad_number", []
    return result


def _cast_field(name, text):
    if name in _INTEGER_COLUMNS:
        return None if parse_number(text) is None else int(parse_number(text))
    return parse_number(text.replace(",", "")) if name == "Avail.st" else text


def parse_excluded_stores(content):
    lines = re.split(b"\r?\n", content.removeprefix(codecs.BOM_UTF8))
    first_fields = (line.split(b",")[0].strip(b" ").strip(b'"') for line in lines)
    return {int(value) for value in first_fields if re.fullmatch(b"[0-9]{1,15}", value)}


def admit_requests(requests, supply):
    """Return the IDs of the requests that the remaining supply fully covers, processed in ID order.

    `requests` maps each request ID to a `{resource: amount}` dict.
    """
    remaining = defaultdict(int, supply)
    admitted = set()
    for request_id, amounts in sorted(requests.items()):
        if all(remaining[resource] >= amount for resource, amount in amounts.items()):
            admitted.add(request_id)
            for resource, amount in amounts.items():
                remaining[resource] -= amount
    return admitted


def roc_auc(labeled_scores):
    """Compute ROC AUC from `(score, is_positive)` pairs: the probability that a positive outscores a negative."""
    counts = Counter(labeled_scores)
    negatives_below = u_statistic = 0
    for score in sorted({score for score, _ in counts}):
        u_statistic += counts[score, True] * (
            negatives_below + counts[score, False] / 2
        )
        negatives_below += counts[score, False]
    return u_statistic / (negatives_below * (counts.total() - negatives_below))
