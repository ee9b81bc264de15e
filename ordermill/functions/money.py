"""Exact monetary arithmetic: amounts are rounded to cents once, then summed only as decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def round_to_cents(amount: str) -> Column:
    """Round a double half up based on its decimal representation, so 1.005 becomes 1.01."""
    return F.expr(f"try_cast({amount} AS {AMOUNT_TYPE})")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Decimal division would keep only six decimal places.
    """
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
