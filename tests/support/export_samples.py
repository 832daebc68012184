"""Synthetic export files for tests, including deliberately corrupt ones."""

import codecs
import random
from itertools import cycle

from tests.support.tables import timestamp_at, make_export_file

HEADERS = {
    "Demand": ["Delivery", "DlvTy", "Ship-to", "Material", "Dlv.qty"],
    "Despatch": ["Reference", "Material", "Quantity"],
    "Stock_LX03": ["Material", "SLoc", "Typ", "StorageBin", "Avail.st", "Lst.plcmnt"],
}

# In either UTF-16 byte order, these characters contain the bytes of a line feed at an odd offset.
MISALIGNED_LINE_FEED = chr(0x4E00) + chr(0x0A05) + chr(0x4E00)

_MATERIALS = [
    "A",
    "B",
    "  B",
    '"A"',
    "007",
    "7",
    "A ",
    "NA",
    "#1",
    '"x""y\tz"',
    "a,b\\",
    "📚",
    MISALIGNED_LINE_FEED,
]
_FILE_NAMES = ["export.txt", ".hidden", "_list 1.XLS", "é/%.gz"]
_EXCLUSION_LINES = [
    b"101",
    b'"102",refit',
    b" 0000103 ",
    b"",
    b"store,note",
    b",104",
    b"\xff\xfe",
    b"1.0",
    b"1" * 16,
]


def encode_utf16(text, big_endian=False):
    if big_endian:
        return codecs.BOM_UTF16_BE + text.encode("utf-16-be")
    return codecs.BOM_UTF16_LE + text.encode("utf-16-le")


def make_export_text(folder, rows, header=None, line_end="\r\n", footer=None):
    """Build an export with preamble, header and footer. Each row is a sequence of fields or a preformatted line."""
    preamble = ["Report", "", "Depot\t1"] + ([""] if folder == "Stock_LX03" else [])
    if footer is None:
        footer = ["", "\t\t0"] if folder == "Despatch" else []
    lines = [*preamble, header or HEADERS[folder], "", *rows, *footer]
    return "".join(
        (line if isinstance(line, str) else "\t".join(map(str, line))) + line_end
        for line in lines
    )


def make_export_bytes(folder, rows, **layout):
    return encode_utf16(make_export_text(folder, rows, **layout))


def make_edge_case_export_files(seed=5):
    """Generate `export_files` rows for a few dozen runs, covering every known edge case and fault."""
    rng = random.Random(seed)
    faults = cycle(
        ["junk", "renamed", "empty", "utf8", "junk", "odd", "surrogate", "cut", "stub"]
    )
    files = []

    def generate_export(folder):
        return _make_edge_case_export(
            rng, folder, next(faults) if len(files) % 7 == 3 else None
        )

    def add_file(site, day_offset, folder, name, content):
        loaded_at = timestamp_at(day_offset, rng.choice([8, 8, 30, 200]))
        files.append(
            make_export_file(
                len(files),
                folder,
                content,
                site=site,
                on=day_offset,
                file_name=name,
                loaded_at=loaded_at,
            )
        )

    for site in ("007", "a/b %41=é", "", ".."):
        latest_exports = {}
        for day_offset in range(7):
            for folder in HEADERS:
                is_resent = folder in latest_exports and rng.random() < 0.1
                latest_exports[folder] = (
                    latest_exports[folder] if is_resent else generate_export(folder)
                )
                file_names = rng.sample(
                    _FILE_NAMES, rng.choices([1, 0, 2], [24, 1, 2])[0]
                )
                for index, name in enumerate(file_names):
                    add_file(
                        site,
                        day_offset,
                        folder,
                        name,
                        generate_export(folder) if index else latest_exports[folder],
                    )
            exclusions = rng.choice([b"\n", b"\r\n"]).join(
                rng.sample(_EXCLUSION_LINES, rng.randrange(5))
            )
            add_file(
                site,
                day_offset,
                "Data",
                rng.choice(["exclusions.csv"] * 3 + ["exclusions_old.csv"]),
                exclusions,
            )
    add_file("lonely", 0, "Data", "notes.txt", b"101")
    return files


def _make_edge_case_export(rng, folder, fault):
    is_stock = folder == "Stock_LX03"
    values_by_column = {
        "Delivery": ["1", "2", "  3", "0004", "2.0"],
        "DlvTy": ["ZLFA", "ZLFA", "ZLFS", '"ZLFS"', "ZLFS ", "zlfa"],
        "Ship-to": ["100", "100", "101", "0000102", "103 "],
        "Material": _MATERIALS,
        "Dlv.qty": ["5", "  10", "2.9", "0", "-1.5", '"7"'],
        "Quantity": ["-5", " -10", "-2.900", "0", "3"],
        "SLoc": ["0001"],
        "Typ": ["916", "OPD", "201", "MS", "600", "999", "TIN", "HP", "NA"],
        "StorageBin": ["X1", "X2", "1", "50", "CELL 201", "INBOUND"],
        "Avail.st": ["3", "   8", "1,200", "2.500", "-2", "0", "abc", "5-"],
        "Lst.plcmnt": ["01.03.2025", "00.00.0000"],
        "Title": [
            "Atlas",
            '12" atlas',
            "back\\",
            '"lone' if is_stock else '"tab\tand ""quotes""" after',
        ]
        * 5
        + ['"open'],
        "": [""],
    }
    values_by_column["Reference"] = values_by_column["Delivery"]
    columns = rng.sample(
        [*HEADERS[folder], "Title", ""], len(HEADERS[folder]) + 2
    ) + rng.choice([[], ["Material"]])
    header = [rng.choice(["", "  "]) + name for name in columns]

    def make_data_row():
        return [
            rng.choice(values_by_column[name]) if rng.random() > 0.01 else ""
            for name in columns
        ]

    noise_rows = ["", " \t ", "Page 2", header, make_data_row()[:2]]
    n_rows = rng.choice([0, 1, 20, 20, 40, 40])
    rows = [
        rng.choice(noise_rows) if rng.random() < 0.15 else make_data_row()
        for _ in range(n_rows)
    ]
    footer = (
        rng.choice(
            [["", make_data_row()], [make_data_row(), make_data_row()], ["", ""], []]
        )
        if folder == "Despatch"
        else []
    )
    if fault == "junk":
        rows.insert(0, ["1e3"] * len(columns))
    if fault == "renamed":
        header = [name.replace("Material", "material") for name in header]

    text = make_export_text(folder, rows, header, rng.choice(["\n", "\r\n"]), footer)
    text = text.rstrip("\r\n") if rng.random() < 0.2 else text
    content = encode_utf16(text, big_endian=rng.random() < 0.5)
    content_by_fault = {
        "empty": b"",
        "utf8": text.encode(),
        "odd": content[:-1],
        "surrogate": content + b"\xd8\xd8",
        "cut": content[: len(content) // 4 * 2],
        "stub": content[:12],
    }
    return content_by_fault.get(fault, content)
