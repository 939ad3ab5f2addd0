"""Text cleaning expressions: null tokens, white space, header names, formula escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing, compared exactly and case-sensitively before any
# trimming. These are the default missing-value markers of the pandas CSV reader,
# which is how delivery files have always been interpreted.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Unicode white space as Python's str.strip() sees it: the White_Space property
# (Java's \s under UNICODE_CHARACTER_CLASS) plus the four separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"
_FORMULA_PATTERN = rf"(?U)^{_WS}*[=+@-]"


def null_tokens_to_null(c: Column) -> Column:
    """A cell exactly equal to a null token becomes NULL; anything else is kept."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def clean_text(c: Column) -> Column:
    """Null tokens to NULL, then strip; a value of only white space becomes ''."""
    return strip_ws(null_tokens_to_null(c))


def normalize_name(c: Column) -> Column:
    """Header normalisation: strip, lower-case, runs outside [a-z0-9] to '_', trim '_'."""
    lowered = F.lower(strip_ws(c))
    underscored = F.regexp_replace(lowered, r"[^a-z0-9]+", "_")
    return F.regexp_replace(underscored, r"^_+|_+$", "")


def escape_formula(c: Column) -> Column:
    """Prefix an apostrophe when the first non-space character starts a spreadsheet formula."""
    return F.when(c.rlike(_FORMULA_PATTERN), F.concat(F.lit("'"), c)).otherwise(c)
