"""The order status filter.

The serving layer keeps rows whose status is exactly ``delivered``: case and white space
matter and NULL never passes. The case-blind form compares under the ``UTF8_LCASE``
collation, which still respects white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"


def is_delivered(column: str = "order_status", ignore_case: bool = False) -> Column:
    """True for delivered rows; NULL (so filtered out) for a NULL status."""
    status = F.col(column)
    if ignore_case:
        return F.collate(status, "UTF8_LCASE") == F.lit(DELIVERED)
    return status == F.lit(DELIVERED)
