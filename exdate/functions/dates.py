"""Date parsing, formatting and bucketing, independent of the session time zone."""

# Date formats for the audit log, stored action histories and adjusted price files.
LOG_DATE = "yyyyMMdd"
HISTORY_DATE = "yyyy/MM/dd"
PRICE_DATE = "yyyy-MM-dd"

# Delimiter for date lists in the audit log.
LIST_SEPARATOR = "|"

_SEPARATED_DATE_REGEX = r"^(?!0000)\d{4}([-/])\d{1,2}\1\d{1,2}\z"
_COMPACT_DATE_REGEX = r"^(?!0000)\d{8}\z"


def parse_date(text: str) -> str:
    """Parse yyyy-M-d, yyyy/M/d or yyyyMMdd, ignoring any time of day; null for invalid dates."""
    date_part = f"substring_index(trim({text}), ' ', 1)"
    iso_date = f"concat_ws('-', left({date_part}, 4), substr({date_part}, 5, 2), right({date_part}, 2))"
    return f"""try_cast(
        CASE WHEN {date_part} RLIKE r'{_SEPARATED_DATE_REGEX}' THEN replace({date_part}, '/', '-')
             WHEN {date_part} RLIKE r'{_COMPACT_DATE_REGEX}' THEN {iso_date}
        END AS DATE)"""


def format_date(date: str, pattern: str) -> str:
    """Format a date, returning an empty string for null."""
    return f"coalesce(date_format({date}, '{pattern}'), '')"


def collect_date_list(date: str, condition: str) -> str:
    """Aggregate the dates that meet ``condition`` into one ascending audit-log list."""
    dates = f"sort_array(collect_list({date}) FILTER (WHERE {condition}))"
    formatted = f"transform({dates}, day -> date_format(day, '{LOG_DATE}'))"
    return f"array_join({formatted}, '{LIST_SEPARATOR}')"


def split_list_entries(text: str) -> str:
    """Split an audit-log list into an array of trimmed, non-empty strings."""
    entries = f"split(coalesce({text}, ''), '[{LIST_SEPARATOR}]')"
    return f"array_remove(transform({entries}, piece -> trim(piece)), '')"


def period_labels(date: str) -> str:
    """Return the reporting periods that contain a date: its month, its year and ``all``."""
    return f"array(date_format({date}, 'yyyy-MM'), date_format({date}, 'yyyy'), 'all')"


def time_slot(timestamp: str, minutes: int) -> str:
    """Floor a timestamp without time zone to the start of its ``minutes``-long bucket."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    bucket_index = f"(hour({timestamp}) * 60 + minute({timestamp})) div {minutes}"
    return f"timestampadd(MINUTE, {bucket_index} * {minutes}, {midnight})"
