"""Month-end date and timestamp helpers, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

MONTH_ENDS_PER_RUN = 3

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = "[0-9]{2}/[0-9]{2}/" + _YEAR
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP = rf"\A({_ISO_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?)(?:Z|([+-]{_HOUR_MINUTE}))?\z"


def as_date(day: date | str) -> date:
    """Convert a date or a DD/MM/YYYY or YYYY-MM-DD string to a ``date``."""
    if isinstance(day, str):
        day = datetime.strptime(day, "%d/%m/%Y" if "/" in day else "%Y-%m-%d")
    return date(day.year, day.month, day.day)


def is_month_end(day: date) -> bool:
    """Check whether the date is the last day of its month."""
    return (day + timedelta(days=1)).day == 1


def get_due_month_ends(run_day: date | str) -> list[date]:
    """Return the three month ends before the month of ``run_day``, oldest first."""
    dates = [as_date(run_day)]
    for _ in range(MONTH_ENDS_PER_RUN):
        dates.append(dates[-1].replace(day=1) - timedelta(days=1))
    return sorted(dates[1:])


def format_date_variants(dates: Iterable[date]) -> list[str]:
    """Format each date in both source formats, so filters can be pushed down to the scan."""
    return [
        text
        for day in dates
        for text in (f"{day:%d/%m}/{day.year:04}", day.isoformat())
    ]


def parse_date(text: str) -> str:
    """Parse a date formatted exactly as DD/MM/YYYY or YYYY-MM-DD; anything else yields null."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_DAY_FIRST_DATE}\z'
        THEN concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))
        WHEN {text} RLIKE r'\A{_ISO_DATE}\z' THEN {text}
    END AS DATE)"""


def date_literal(day: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def is_month_end_expr(day: str) -> str:
    """Build a predicate that is true on the last day of a month."""
    return f"(day(date_add({day}, 1)) = 1)"


def shift_month_end(month_end: str, months: int) -> str:
    """Shift a month end by ``months`` calendar months, backwards if negative."""
    return f"last_day(add_months({month_end}, {months}))"


def parse_timestamp(text: str) -> str:
    """Parse ISO 8601 text with an optional offset to a UTC TIMESTAMP_NTZ, or null if invalid."""
    local_time, offset = (
        f"regexp_extract({text}, r'{_ISO_TIMESTAMP}', {group})" for group in (1, 2)
    )
    offset_interval = (
        f"CAST(IF({offset} = '', '00:00', {offset}) AS INTERVAL HOUR TO MINUTE)"
    )
    return f"(try_cast({local_time} AS TIMESTAMP_NTZ) - {offset_interval})"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, with six fractional digits unless they are all zero."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def seconds_between(start: str, end: str) -> str:
    """Compute the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def start_of_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
