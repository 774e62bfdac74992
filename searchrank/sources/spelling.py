"""Regular expressions for numbers and timestamps in the text formats.

Spark's casts are more lenient (whitespace, ``+1``, ``1d``, ``Infinity``), so text is validated
against these patterns before casting.
"""

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
INFINITY_PATTERN = r"-?inf"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` at both ends, avoiding ``$``, which matches before a trailing newline."""
    return rf"\A(?:{pattern})\z"
