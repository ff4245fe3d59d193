"""Monetary aggregation and review score rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this amount a double no longer has reliable cent precision.
_LARGEST_EXACT_AMOUNT = "1e13D"


def money_sum(*col_names: str, times: str | None = None) -> Column:
    """Sum one or more amount columns across rows, returning 0 if all values are null.

    Whole cents and sub-cent remainders are summed separately. Doubles add integers exactly, so
    typical amounts give the same total regardless of partitioning, at the speed of a double sum.
    Unlike a decimal cast, this neither rounds sub-cent amounts nor overflows on very large ones.

    Args:
        times: Name of a weight column giving the number of times to count each row.
    """
    cents, remainders = [], []
    for col_name in col_names:
        amount = f"coalesce(`{col_name}`, 0D)"
        whole_cents = (
            f"if(abs({amount}) < {_LARGEST_EXACT_AMOUNT}, rint({amount} * 100D), 0D)"
        )
        cents.append(whole_cents)
        remainders.append(f"({amount} - {whole_cents} / 100D)")
    weight = f" * `{times}`" if times else ""
    total = f"sum(({' + '.join(cents)}){weight}) / 100D + sum(({' + '.join(remainders)}){weight})"
    return F.expr(f"coalesce({total}, 0D)")


def round_score(mean_score: Column) -> Column:
    """Round a mean review score to an integer using half-even rounding."""
    return F.bround(mean_score).cast("int")
