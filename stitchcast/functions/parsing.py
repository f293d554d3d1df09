"""Parsers for manually entered names, numbers and dates. Unparseable values become null."""

from datetime import datetime

from stitchcast.functions.expressions import literal

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented letters that are mapped to ASCII when normalizing column names.
_ACCENTED = "áàéèíìóòúùñ"
_UNACCENTED = "aaeeiioouun"

_PLAIN_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"

# Only years 1678 to 2261 are valid; a series spanning a wider range would indicate a typo.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_MIN_TIMESTAMP = datetime(1678, 1, 1)
_MAX_TIMESTAMP_EXCLUSIVE = datetime(2262, 1, 1)

_TIME_OF_DAY = r"(?:[ T]\d\d:\d\d(?::\d\d)?)?"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d{_TIME_OF_DAY}\z"
_DAY_FIRST_DATE = rf"\A\d\d?([/-])\d\d?\1{_YEAR}{_TIME_OF_DAY}\z"
_SHORTEST_DATE = "1/1/2000"

_SERIAL_EPOCH = datetime(1899, 12, 30)


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` removes only ASCII spaces."""
    return f"trim(BOTH {literal(_WHITE_SPACE)} FROM {text})"


def title_case(text: str) -> str:
    """Capitalize every run of letters, so ``t-sHIRT 3d`` becomes ``T-Shirt 3D``."""
    runs = rf"regexp_extract_all({text}, r'\pL+\PL*|\PL+', 0)"
    # initcap's search for Unicode word boundaries is slow, so use a fast path for ASCII runs.
    ascii_capitalized = "upper(substr(run, 1, 1)) || lower(substr(run, 2))"
    capitalized = (
        f"IF(octet_length(run) = length(run), {ascii_capitalized}, initcap(run))"
    )
    return f"array_join(transform({runs}, run -> {capitalized}), '')"


def column_name(header: str) -> str:
    """Normalize a header to an identifier, so ``Categoría (MXN)`` becomes ``categoria_mxn``."""
    unaccented = f"translate(lower({strip(header)}), '{_ACCENTED}', '{_UNACCENTED}')"
    snake_case = f"regexp_replace({unaccented}, {literal(f'[{_WHITE_SPACE}]+')}, '_')"
    return rf"coalesce(regexp_replace({snake_case}, r'[^\pL\pN_]', ''), '')"


def parse_decimal(stripped: str) -> str:
    """Parse a decimal with a magnitude below one billion.

    Exponents are allowed, but thousands separators are not. The magnitude is checked as a double
    first to avoid expanding an extreme exponent.
    """
    magnitude = f"abs(try_cast({stripped} AS DOUBLE))"
    return rf"""CASE
        WHEN {stripped} NOT RLIKE r'\A{_PLAIN_NUMBER}{_EXPONENT}\z' THEN NULL
        WHEN {magnitude} < 1E-9 THEN 0
        WHEN {magnitude} <= 1E9 THEN try_cast({stripped} AS DECIMAL(37, 28)) END"""


def _sorts_after_digits(stripped: str) -> str:
    """Check whether text sorts after all signs and digits, so slower regexes can be skipped."""
    return f"{stripped} >= ':'"


def parse_double(stripped: str) -> str:
    """Parse a decimal number without an exponent as a double."""
    return rf"""CAST(CASE
        WHEN {_sorts_after_digits(stripped)} THEN NULL
        WHEN {stripped} RLIKE r'\A{_PLAIN_NUMBER}\z' THEN {stripped} END AS DOUBLE)"""


def text_date(stripped: str) -> str:
    """Parse an ISO or day-first date with an optional time as TIMESTAMP_NTZ."""
    reordered = rf"regexp_replace({stripped}, r'\A(\d+).(\d+).(\d+)', '$3-$2-$1')"
    return f"""try_cast(CASE
        WHEN octet_length({stripped}) < {len(_SHORTEST_DATE)} OR {_sorts_after_digits(stripped)} THEN NULL
        WHEN {stripped} RLIKE r'{_ISO_DATE}' THEN {stripped}
        WHEN {stripped} RLIKE r'{_DAY_FIRST_DATE}' THEN {reordered} END AS TIMESTAMP_NTZ)"""


def serial_date(days: str) -> str:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second."""
    start, end = (
        (bound - _SERIAL_EPOCH).total_seconds()
        for bound in (_MIN_TIMESTAMP, _MAX_TIMESTAMP_EXCLUSIVE)
    )
    # The extra microseconds make an exact half second round up despite floating-point error.
    seconds = f"({days} * 86400 + 0.500002D)"
    in_range = f"IF({seconds} >= {literal(start)} AND {seconds} < {literal(end)}, {seconds}, NULL)"
    return f"({literal(_SERIAL_EPOCH)} + floor({in_range}) * INTERVAL '1' SECOND)"
