"""Column expressions that normalize raw values from the two data sources."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, unix_micros, when

# Maps the charting provider's four nonstandard team codes to the standard ones.
PROVIDER_TEAM_CODES = {"CLV": "CLE", "BLT": "BAL", "ARZ": "ARI", "HST": "HOU"}

PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

MICROS_PER_HOUR = 3_600_000_000


def normalize_team_code(column: str) -> Column:
    """Map a provider team code to the standard code. Other values pass through unchanged."""
    cases = " ".join(
        f"WHEN '{raw}' THEN '{code}'" for raw, code in PROVIDER_TEAM_CODES.items()
    )
    return expr(f"CASE `{column}` {cases} ELSE `{column}` END")


def is_present(column: str) -> Column:
    """Check whether a string is populated; the provider encodes missing values as either null or ''."""
    return col(column).isNotNull() & (col(column) != "")


def parse_decimal(text: Column) -> Column:
    """Parse a manually entered decimal such as ' 2.5'. Values like '', 'NaN', '2,4', '3s' and '1e3' become null."""
    return when((text != "") & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def nan_as_null(column: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return expr(f"nanvl(`{column}`, NULL)")


def hours_between(start: str, end: str) -> Column:
    """Return the elapsed hours between two timestamps, unaffected by DST changes in the session time zone."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds(`{timestamp}`) / 86400)))")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(timestamp.cast("date"), "week")
