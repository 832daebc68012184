"""Keys, labels and exceptions shared across the library."""

from pyspark.sql.types import DecimalType

# A run is one warehouse's report for one day.
RUN_KEY = ["site", "report_date"]
# Each run has one report per delivery type.
REPORT_KEY = [*RUN_KEY, "dlv_ty"]
# A need is the undelivered quantity of one material in one report.
NEED_KEY = [*REPORT_KEY, "material"]
# An item is the total ordered for one material by one delivery in one run.
ITEM_KEY = [*RUN_KEY, "delivery", "material"]

# Reported delivery types, in the order in which shared stock is allocated to them.
REPORTED_TYPES = ("ZLFA", "ZLFS")

# Fallback area for anything that cannot be attributed to a real area.
NO_STOCK = "NoStock"

# Values of `merge_tag`, which indicates whether a row had a match in the join.
MATCHED = "both"
UNMATCHED = "left_only"

QUANTITY_TYPE = DecimalType(18, 3)


class InputError(ValueError):
    """Raised when a job cannot start because its input is missing or malformed."""
