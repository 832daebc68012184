"""Synthetic test documents and helpers for comparing results."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelftrace.runtime import create_small_df

COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "row_hash",
    "kept",
    "size",
    "taken",
    "copy",
    "x",
    "node",
    "words",
    "count",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate reproducible random sentences from a fixed vocabulary."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ra se ti vo zu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Build documents covering nulls in every column, empty and long texts, ties, duplicate rows and ids, and unusual characters."""
    long_text = generate_text(1, 40_000)
    tied_text = generate_text(2, 80)
    duplicate_text = generate_text(3, 70)
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\x0b\x0c\r"),
        make_document(9004, long_text),
        make_document(9005, long_text.replace(" ", "  ")),
        make_document(9006, long_text + " more"),
        make_document(9008, tied_text),
        make_document(9007, tied_text),
        make_document(None, tied_text),
        make_document(9009, duplicate_text),
        make_document(9009, duplicate_text),
        make_document(9010, generate_text(4, 60)),
        make_document(9010, generate_text(5, 60)),
        make_document(None, generate_text(6, 90), None, None),
        make_document(None, generate_text(7, 90), None, "Web"),
        make_document(-5, generate_text(8, 90), "en", None),
        make_document(9011, "One"),
        make_document(9012, "ÉÀ ONE two three four \x1c\x85 \x00 😀 漢字", "xx", "😀"),
        make_document(
            9013,
            "a b c " * 40 + "\n\n \nsame line\nsame line\r\nsame line\n \n",
            "xx",
            "～",
        ),
        make_document(9014, "x" * 30_000),
        make_document(9015, "it's we're I'll  a.<|endoftext|> <|endoftext|>\n\n b"),
    ]


def to_dataframe(spark, rows):
    """Build a DataFrame of documents with `CONFLICTING_COLUMN_NAMES` added as extra columns."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    df = create_small_df(
        spark, [[row[name] for name in COLUMNS] for row in rows], schema
    ).repartition(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def id_order(row):
    """Return a sort key that orders by `doc_id`, nulls last."""
    return row["doc_id"] is None, row["doc_id"] or 0


def to_multiset(rows, *columns):
    """Count each combination of `columns` values in Rows or dicts."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
