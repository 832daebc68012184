"""Default storage rules for warehouses that have no rule tables of their own."""

from shelftrace.model import NO_STOCK

# Warehouse areas and their storage types, in tracing order: from despatch upstream to goods-in,
# followed by the problem areas.
AREAS = {
    "916": ["916"],
    "OPD": ["OPD"],
    "Open_tote": [str(code) for code in range(201, 229)],
    "Chute-end": ["1"],
    "Mezz": ["MS", "MSX", "MIX", "MP"],
    "MPR": ["MPR"],
    "PBS": ["PB1", "PB2", "PB3", "PB4"],
    "FM": ["FM"],
    "FP": ["FP"],
    "Putaway": ["P&D", "BPD"],
    "Inbound": ["600", "601", "603", "604", "609"],
    "999": ["999"],
    "923": ["923"],
    "HP": [],
    NO_STOCK: [],
}

# Storage types whose stock is always excluded.
REMOVED_TYPES = ["TIN", "TCR", "TIO", "MPB"]

# Bins whose stock is excluded, by delivery type.
EXCLUDED_BINS = {
    "ZLFA": [str(chute) for chute in range(1, 25)]
    + [f"CELL {cell}" for cell in range(201, 229)],
    "ZLFS": ["INBOUND", "50"],
}

# The rules above, expressed as rows of the three rule tables.
DEFAULT_RULES = {
    "storage_types": [
        (typ, area, False) for area, types in AREAS.items() for typ in types
    ]
    + [(typ, None, True) for typ in REMOVED_TYPES],
    "storage_areas": [(area, rank) for rank, area in enumerate(AREAS, start=1)],
    "bin_exclusions": [
        (dlv_ty, storage_bin)
        for dlv_ty, bins in EXCLUDED_BINS.items()
        for storage_bin in bins
    ],
}
