"""Numeric parsing and arithmetic expressions that handle nulls and floating-point error."""

# A cast alone would also accept surrounding whitespace, "NaN", "inf" and Java's "14.5d".
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

ZERO_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-12


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('Infinity'))"


def plain_number(text: str) -> str:
    """Parse decimal or scientific notation to a finite double, or null if invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND {is_finite(value)}, {value}, NULL)"


def whole_number(text: str) -> str:
    """Parse an integer string to a bigint, or null if invalid."""
    return f"IF({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def round_decimal_text(text: str, value: str, scale: int) -> str:
    """Round half-even using the exact digits of ``text``; ``value`` is ``text`` parsed as a double.

    The double can only round incorrectly near a midpoint. There the number and the midpoint have
    the same magnitude, so their significant digits can be compared as strings at any precision.
    """
    scaled = f"{value} * 1e{scale}"
    abs_floor = f"floor(abs({scaled}))"
    digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    midpoint = f"string(10 * {abs_floor} + 5)"
    # '.' sorts before every digit, so appending it only affects exact ties. Referencing each
    # subexpression once keeps the generated method small enough for the JVM to compile.
    round_up = f"{digits} || repeat('.', int({abs_floor} & 1)) > {midpoint}"
    is_unambiguous = f"abs({scaled} - rint({scaled})) < 0.499"
    rounded = f"IF({is_unambiguous}, rint({scaled}), sign({value}) * ({abs_floor} + int({round_up})))"
    return normalize_negative_zero(
        f"IF(abs({value}) >= 1e7, bround({value}, {scale}), {rounded} / 1e{scale})"
    )


def normalize_negative_zero(value: str) -> str:
    """Convert -0.0 to 0.0, leaving other values unchanged."""
    return f"({value} + 0D)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Use before comparisons, as Spark sorts NaN above every number."""
    return f"nanvl({value}, NULL)"


def null_to_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def clamp_non_negative(amount: str) -> str:
    """Replace null or negative amounts with 0."""
    return f"greatest(0D, {amount})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return null_to_zero(f"try_divide({numerator}, {denominator})")


def exceeds(value: str, threshold: float) -> str:
    """Check whether a value exceeds a positive threshold by more than floating-point error."""
    return f"coalesce({value} > {threshold * (1 + RELATIVE_TOLERANCE)}D, false)"


def round_to_hundredths(value: str) -> str:
    """Round half-even to two decimals, pre-rounding so summation error cannot affect ties."""
    return f"bround(bround({value}, 10), 2)"


def snap_to_zero(value: str) -> str:
    """Snap near-zero values to 0 so cancellation error cannot produce a spurious sign."""
    return f"IF(abs({value}) <= {ZERO_TOLERANCE}, 0D, {value})"


def slope(first: str, second: str, third: str) -> str:
    """Compute the least-squares slope of three evenly spaced values, ignoring nulls.

    The slope is 0 with fewer than two values. If both endpoints are present, the middle value
    has no effect.
    """
    return (
        f"coalesce(({third} - {first}) / 2, {second} - {first}, {third} - {second}, 0D)"
    )
