"""Display formatting for numbers and codes in lists, notifications and reports."""

from tillguard.functions.expressions import double

# The JVM prints only enough digits to uniquely identify a double, which may be too few at or above this magnitude.
_LARGE_NUMBER_THRESHOLD = "1e10D"

# Number of three-digit groups in the largest double.
_DIGIT_GROUPS = 103


def format_fixed_point(number: str, scale: int, grouped: bool = False) -> str:
    """Format a number to ``scale`` decimals (at most 4), rounding its exact binary value half to even. Null shows as 0."""
    decimal_pattern = "." + "0" * scale if scale else ""
    # The JVM incorrectly treats the double nearest to half of the last decimal place as an exact tie.
    half_unit = float(f"5e-{scale + 1}")
    rounded_half_unit = f"signum({number}) * {double(round(half_unit, scale))}"
    value = f"if(abs({number}) = {double(half_unit)}, {rounded_half_unit}, coalesce(double({number}), 0D))"
    default_expr = (
        f"format_number({value}, '{'#,##0' if grouped else '0'}{decimal_pattern}')"
    )

    magnitude = f"abs(double({number}))" if scale else f"abs(rint({number}))"
    fraction = f"format_number({magnitude} % 1, '0{decimal_pattern}')"
    integer_part = _format_exact_digits(
        f"({magnitude} - {magnitude} % 1 + int(left({fraction}, 1)))",
        "," if grouped else "",
    )
    large_number_expr = (
        f"concat(if({number} < 0, '-', ''), {integer_part}, substr({fraction}, 2))"
    )
    return f"if({magnitude} >= {_LARGE_NUMBER_THRESHOLD} AND {magnitude} < double('inf'), {large_number_expr}, {default_expr})"


def _format_exact_digits(number: str, separator: str) -> str:
    """Format an integer-valued double exactly: split its top 60 bits into three-digit groups and rescale by doubling."""
    exponent = "greatest(int(log2(whole)) - 60, 0)"
    leading_bits = f"bigint(whole / pow(2, {exponent}))"
    digit_groups = f"transform(sequence(0, {_DIGIT_GROUPS}), at -> if(at < 7, {leading_bits} DIV bigint(pow(1000, at)) % 1000, 0))"
    doubled_groups = "transform(low, (digits, at) -> 2 * digits % 1000 + if(get(low, at - 1) >= 500, 1, 0))"
    scaled_groups = f"aggregate(array_repeat(0, {exponent}), {digit_groups}, (low, step) -> {doubled_groups})"
    formatted = f"array_join(reverse(transform({scaled_groups}, digits -> lpad(digits, 3, '0'))), '{separator}')"
    return (
        f"trim(LEADING '0,' FROM transform(array({number}), whole -> {formatted})[0])"
    )


def format_currency(amount: str) -> str:
    """Format an amount as currency, such as ``$1,234.50`` or ``$-25.50``."""
    return f"concat('$', {format_fixed_point(amount, 2, grouped=True)})"


def format_heading(code: str, missing: str = "-") -> str:
    """Format a code as a heading, so ``pending_review`` becomes ``PENDING REVIEW``."""
    return f"coalesce(upper(replace({code}, '_', ' ')), '{missing}')"
