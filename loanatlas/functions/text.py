"""SQL expressions for string columns."""

from collections.abc import Mapping

from loanatlas.functions.sql import identifier, literal

# Code points with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    characters = "".join(f"\\u{code_point:04X}" for code_point in WHITE_SPACE)
    return f"btrim({text}, '{characters}')"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"IF({text} = '', NULL, {text})"


def has_text(text: str) -> str:
    """Check whether a string is non-null and non-empty. The result is never null."""
    return f"({text} IS NOT NULL AND octet_length({text}) > 0)"


def json_object(fields: Mapping[str, str]) -> str:
    """Build a JSON object from a mapping of keys to column names, keeping null fields."""
    pairs = ", ".join(
        f"{literal(key)}, {identifier(column)}" for key, column in fields.items()
    )
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
