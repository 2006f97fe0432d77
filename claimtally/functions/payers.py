"""Payer classification."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The payer name that identifies self-pay, and the ownership value that identifies public plans.
SELF_PAY_NAME = "NO_INSURANCE"
PUBLIC_OWNERSHIP = "GOVERNMENT"

UNINSURED = "Uninsured"
GOVERNMENT = "Government"
PRIVATE = "Private"


def classify_payer(name: Column, ownership: Column) -> Column:
    """Return the payer class. Self-pay takes precedence over ownership, and unknown payers default to private."""
    return (
        when(name == SELF_PAY_NAME, UNINSURED)
        .when(ownership == PUBLIC_OWNERSHIP, GOVERNMENT)
        .otherwise(PRIVATE)
    )
