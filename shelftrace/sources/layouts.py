"""Layouts of the three tab-separated UTF-16 exports produced by the warehouse system."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ExportLayout:
    """File layout of an export. Line numbers are zero-based, and data starts two lines after the header.

    Attributes:
        folder: Drop folder in which the export arrives.
        table: Warehouse table that the export's rows correspond to.
        header_line: Line number of the header row.
        headers: Mapping from each required column to its name in the header row.
        quantity: Column that holds the row's quantity in units.
        whole_numbers: Integer columns in which a non-numeric value invalidates the entire file.
        footer_lines: Number of trailing non-data lines to skip.
        quoting: Whether double quotes enclose fields. If False, they are literal characters.
    """

    folder: str
    table: str
    header_line: int
    headers: dict[str, str]
    quantity: str
    whole_numbers: tuple[str, ...] = ()
    footer_lines: int = 0
    quoting: bool = True

    @property
    def typed_schema(self) -> str:
        """DDL schema of this export's rows after type casting."""
        types = dict.fromkeys(self.headers, "string")
        types |= {self.quantity: "decimal(18,3)"} | dict.fromkeys(
            self.whole_numbers, "bigint"
        )
        return ", ".join(
            [
                "site string",
                "report_date date",
                *(f"{name} {dtype}" for name, dtype in types.items()),
            ]
        )


DEMAND_LAYOUT = ExportLayout(
    folder="Demand",
    table="demand_lines",
    header_line=3,
    headers={
        "delivery": "Delivery",
        "dlv_ty": "DlvTy",
        "ship_to": "Ship-to",
        "material": "Material",
        "dlv_qty": "Dlv.qty",
    },
    quantity="dlv_qty",
    whole_numbers=("delivery", "ship_to", "dlv_qty"),
)

DESPATCH_LAYOUT = ExportLayout(
    folder="Despatch",
    table="despatch_lines",
    header_line=3,
    headers={"reference": "Reference", "material": "Material", "quantity": "Quantity"},
    quantity="quantity",
    whole_numbers=("reference", "quantity"),
    footer_lines=2,
)

STOCK_LAYOUT = ExportLayout(
    folder="Stock_LX03",
    table="stock_bins",
    header_line=4,
    headers={
        "material": "Material",
        "sloc": "SLoc",
        "typ": "Typ",
        "storage_bin": "StorageBin",
        "avail_st": "Avail.st",
        "lst_plcmnt": "Lst.plcmnt",
    },
    quantity="avail_st",
    quoting=False,
)

LAYOUTS = (DEMAND_LAYOUT, DESPATCH_LAYOUT, STOCK_LAYOUT)

# A run's optional parent directory for its export folders, and its run-specific store exclusion list.
DATA_FOLDER = "Data"
EXCLUSIONS_FILE = "exclusions.csv"
