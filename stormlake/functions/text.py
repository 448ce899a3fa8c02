"""Lenient parsing of text fields and file paths."""

# An optional sign and digits with at most one decimal point, optionally padded with ASCII spaces or control characters.
_INTEGER_PATTERN = (
    r"^[\x00-\x20\x7f]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7f]*\z"
)


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` matches a Java regular expression, which must not contain single quotes."""
    return f"({text} RLIKE r'{pattern}')"


def parse_integer(text: str) -> str:
    """Parse text as a 32-bit integer, truncating toward zero; null on invalid input or overflow.

    Plain integers only need the cast. The regex is a fallback for rare values such as ``63.7``
    or ``.5``, which it rewrites as the sign, a leading zero and the integer part.
    """
    integer_part = f"regexp_replace({text}, r'{_INTEGER_PATTERN}', '$10$2')"
    return (
        f"coalesce(try_cast({text} AS INT), "
        f"if({matches(text, _INTEGER_PATTERN)}, try_cast({integer_part} AS INT), NULL))"
    )


def field(fields: str, index: int) -> str:
    """Return the trimmed field at a zero-based index of a split line; null if out of bounds."""
    return f"trim(get({fields}, {index}))"


def base_name(path: str) -> str:
    """Return the text after the last slash, which is empty for a directory marker."""
    return f"substring_index({path}, '/', -1)"
