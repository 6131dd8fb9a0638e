"""Default settings for the chain: reported and audited stores, tax codes and reporting dates."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Store:
    """A store with its own group of columns in the report."""

    store_id: int
    prefix: str
    order_code_header: str = "Order Code"

    def column(self, name: str) -> str:
        """Return the store-prefixed column name for an attribute, such as ``ab_cost``."""
        return f"{self.prefix}_{name}"


AB = Store(12, "ab")
VIC = Store(9, "vic", order_code_header="Code")
PTC = Store(6, "ptc", order_code_header="Code")

REPORTED_STORES = (AB, VIC, PTC)
HOME_STORE = AB

# Federal and provincial sales tax codes. Store 9 charges both.
GST_CODE = 2
PST_CODE = 7

# Reporting dates for the built-in queries: the inventory snapshot date and the month ends covered
# by the change feed. The underlying jobs all take their dates as arguments.
SNAPSHOT_DATE = date(2024, 1, 31)
FEED_MONTH_ENDS = (date(2024, 2, 29), date(2024, 3, 31), date(2024, 4, 30))
