"""Sum aggregates that support retracting an amount without loss of precision.

Floating-point addition is not reversible: small amounts added to 1e18 are lost to rounding. A *reversible
sum* accumulates normal amounts as decimals with scale 12, which cannot overflow before 10^12 rows. Outliers
with a magnitude of 10^14 or more are stored in an array, where a retraction cancels the matching amount.
"""

REVERSIBLE_SUM_TYPE = "struct<ordinary: decimal(38, 12), absurd: array<double>>"

_OVERFLOW_THRESHOLD = "1e14D"


def summand(amount: str, weight: str) -> str:
    """Build a ``reversible_sum`` input struct from an amount and a weight of 1 or -1. Null counts as 0."""
    signed_amount = f"{weight} * {amount}"
    return f"""struct(
        if(abs({amount}) < {_OVERFLOW_THRESHOLD}, CAST({signed_amount} AS decimal(28, 12)), NULL) AS ordinary,
        if(abs({amount}) >= {_OVERFLOW_THRESHOLD}, {signed_amount}, NULL) AS absurd
    )"""


def reversible_sum(column: str, where: str = "true") -> str:
    """Aggregate a column of summands over the matching rows into a reversible sum."""
    return f"""struct(
        sum(if({where}, {column}.ordinary, NULL)) AS ordinary,
        collect_list(if({where}, {column}.absurd, NULL)) AS absurd
    )"""


def merge_sums(column: str) -> str:
    """Aggregate a column of reversible sums into a single reversible sum."""
    return f"struct(sum({column}.ordinary) AS ordinary, flatten(collect_list({column}.absurd)) AS absurd)"


def sum_to_double(column: str) -> str:
    """Convert a reversible sum to a double."""
    net_count = f"(size(array_remove({column}.absurd, -amount)) - size(array_remove({column}.absurd, amount)))"
    outlier_amounts = (
        f"array_sort(array_distinct(transform({column}.absurd, signed -> abs(signed))))"
    )
    base_sum = f"coalesce(double({column}.ordinary), 0D)"
    return f"aggregate({outlier_amounts}, {base_sum}, (total, amount) -> total + if({net_count} = 0, 0D, {net_count} * amount))"
