"""Parse raw string cells into typed values. Invalid values never raise an error.

Each function takes a column name. The parsers are SQL templates because they are applied to dozens
of columns per job, and a template needs a single Py4J call instead of one per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_to_date, when

# Tokens treated as null on an exact match, before trimming.
MISSING_TOKENS = (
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
)
# The subset that is also treated as null after trimming whitespace.
PADDED_MISSING_TOKENS = ("", "nan", "None")

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

FIRST_YEAR, LAST_YEAR = 1678, 2261
WIDE_NUMBER_TYPE = "decimal(28,10)"
# Spark sums decimals of up to eight digits as plain integers, and wider ones far more slowly.
COMPACT_DECIMAL_TYPE = "decimal(8,3)"
ISO_DATE_FORMAT = "yyyy-MM-dd"

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?{_PADDING_PATTERN}\z"
# Matches zero with an exponent, or any value with an exponent below -9999. A decimal cast would
# reject the former and take minutes to expand the latter.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\A{_PADDING_PATTERN}[+-]?(?:(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE][+-]?[0-9]++"
    rf"|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}+){_PADDING_PATTERN}\z"
)
_COMPACT_DECIMAL_PATTERN = r"\A[0-9]{1,5}\.[0-9]{0,3}\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text(name: str) -> Column:
    """Trim surrounding whitespace and convert missing-value tokens to null."""
    cell = _quote_identifier(name)
    return expr(f"""
        CASE WHEN {cell} IN ({_to_sql_list(MISSING_TOKENS)}) THEN NULL
             WHEN {_is_unpadded(cell)} THEN {cell}
             WHEN {_trim_whitespace(cell)} NOT IN ({_to_sql_list(PADDED_MISSING_TOKENS)}) THEN {_trim_whitespace(cell)}
        END
    """)


def number(name: str) -> Column:
    """Parse the cell as an exact decimal with scale 10, returning null if it is invalid.

    A valid number has an optional sign, ASCII digits with an optional decimal point, and an
    optional exponent. Its magnitude must be below 1e18.
    """
    cell = _quote_identifier(name)
    # Fast path: plain digits skip the full regexes, and short integers also skip decimal parsing.
    is_short_integer = f"octet_length({cell}) <= 8 AND NOT contains({cell}, '.')"
    return expr(f"""
        if({_contains_only(cell, "0123456789.")},
           if({is_short_integer}, cast(int({cell}) AS {WIDE_NUMBER_TYPE}), try_cast({cell} AS {WIDE_NUMBER_TYPE})),
           try_cast({_normalise_numeric_string(cell)} AS {WIDE_NUMBER_TYPE}))
    """)


def short_number(name: str) -> Column:
    """Parse a plain unsigned number that fits `COMPACT_DECIMAL_TYPE`. Return null otherwise."""
    cell = _quote_identifier(name)
    return expr(f"""
        CASE WHEN contains({cell}, '.')
             THEN if({cell} RLIKE r'{_COMPACT_DECIMAL_PATTERN}', try_cast({cell} AS {COMPACT_DECIMAL_TYPE}), NULL)
             WHEN octet_length({cell}) <= 5 AND {_contains_only(cell, "0123456789")}
             THEN cast(int({cell}) AS {COMPACT_DECIMAL_TYPE})
        END
    """)


def whole_number(name: str) -> Column:
    """Parse the cell losslessly as a bigint: `12.0` and `1e3` are valid, `12.5` becomes null."""
    cell = _quote_identifier(name)
    decimal_value = f"try_cast({_normalise_numeric_string(cell)} AS decimal(29,10))"
    return expr(f"""
        CASE WHEN {_contains_only(cell, "0123456789")} THEN try_cast({cell} AS bigint)
             WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint)
        END
    """)


def month_start(year: str, month: str) -> Column:
    """Build the month's start date from integer columns. Return null if either is out of range."""
    year = _quote_identifier(year)
    month = _quote_identifier(month)
    return expr(f"""
        CASE WHEN {year} >= {FIRST_YEAR} AND {year} <= {LAST_YEAR}
              AND {month} >= 1 AND {month} <= 12
             THEN make_date(int({year}), int({month}), 1)
        END
    """)


def date(name: str, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date using `pattern`. Return null if it is invalid or outside the supported years."""
    cell = expr(_trim_whitespace(_quote_identifier(name)))
    if pattern == ISO_DATE_FORMAT:
        parsed_date = when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))
    else:
        parsed_date = try_to_date(cell, pattern)
    return when(F.year(parsed_date).between(FIRST_YEAR, LAST_YEAR), parsed_date)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _to_sql_list(tokens: tuple[str, ...]) -> str:
    return ", ".join(f"'{token}'" for token in tokens)


def _trim_whitespace(cell: str) -> str:
    return f"trim(BOTH '{WHITE_SPACE}' FROM {cell})"


def _is_unpadded(cell: str) -> str:
    """Build a cheap check that both ends are visible ASCII, so most cells can skip trimming."""
    last_char = f"substring({cell}, -1)"
    return (
        f"{cell} >= '!' AND {cell} < '~' AND {last_char} >= '!' AND {last_char} < '~'"
    )


def _contains_only(cell: str, allowed_chars: str) -> str:
    matches_regex = rf"{cell} RLIKE r'\A[{allowed_chars}]+\z'"
    return f"if(octet_length({cell}) = 1, contains('{allowed_chars}', {cell}), {matches_regex})"


def _normalise_numeric_string(cell: str) -> str:
    """Build SQL that normalises the cell for a decimal cast. Non-numeric values become null."""
    return f"""
        CASE WHEN {cell} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN '0'
             WHEN {cell} RLIKE r'{_NUMBER_PATTERN}' THEN {_trim_whitespace(cell)}
        END
    """
