"""Strict parsers for numeric and boolean strings.

Spark's built-in casts are too permissive: they accept values such as ``NaN``, ``0x1p3`` and ``5d``.
"""

_DECIMAL_PATTERN = r"\A *+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse a decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def parse_int(text: str) -> str:
    """Parse a 32-bit integer with optional sign and surrounding spaces. Return null if invalid."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS int), NULL)"


def as_double(column: str, data_type: str) -> str:
    """Cast a column of the given type to double, parsing strings strictly."""
    return parse_double(column) if data_type == "string" else f"double({column})"


def matches_any_word(value: str, *words: str) -> str:
    """Check whether the untrimmed value matches one of the words, ignoring case."""
    return rf"string({value}) RLIKE r'(?i)\A({'|'.join(words)})\z'"


def parse_flag(value: str) -> str:
    """Return 1 for boolean true or the case-insensitive string TRUE, and 0 for anything else, including null."""
    return f"if({matches_any_word(value, 'true')}, 1, 0)"
