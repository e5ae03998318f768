"""Column expressions that read one access-log line.

A line is Common Log Format, optionally followed by the Combined Log Format
referer and user agent::

    10.0.0.1 - - [02/Feb/2025:16:18:30 +0100] "GET /products/lamp?id=7 HTTP/1.1" 200 512

Every expression here is a built-in Spark expression, so parsing runs inside
whole-stage code generation and Catalyst drops the expressions a report does
not use. All of them return ``''`` or NULL on malformed input instead of
raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the time between the square brackets: two-digit day, English
# month abbreviation, four-digit year, time, then a +hhmm or -hhmm offset.
TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
# The text of the first [ ] pair, captured only when it has exactly that
# shape: everything before the first '[' is skipped, and the shape must run
# up to the next ']'. One regular expression both finds and checks it.
SHAPED_TIME_REGEX = (
    r"^[^\[]*\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
)

# Request parts, as Java regular expressions. `\w` is ASCII-only and `(?s)`
# lets `.` match any character.
TIME_TEXT_REGEX = r"(?s)\[(.*?)\]"
METHOD_REGEX = r'"(\w+) '
URL_REGEX = r'(?s)"\w+ (.*?) HTTP'
PROTOCOL_REGEX = r'(?s)(HTTP/\d.\d)"'

# Token positions, counted from 0, after splitting at every single space.
STATUS_TOKEN = 8
SIZE_TOKEN = 9
ACCOUNT_TOKEN = 2

REQUEST_COLUMNS = ("ip", "timestamp", "method", "url", "protocol", "status", "size")


def tokens(line: Column) -> Column:
    """The line split at every single space; repeated spaces give empty tokens."""
    return F.split(line, " ")


def token(line: Column, index: int) -> Column:
    """Token ``index`` (from 0), or NULL when the line has fewer tokens."""
    return F.get(tokens(line), index)


def client_ip(line: Column) -> Column:
    """Token 0: the text before the first space (the whole line if it has none)."""
    return F.substring_index(line, " ", 1)


def time_text(line: Column) -> Column:
    """The text inside the first pair of square brackets, or ''."""
    return F.regexp_extract(line, TIME_TEXT_REGEX, 1)


def event_time(line: Column) -> Column:
    """The request time as an instant, NULL unless it has the exact log shape.

    Impossible dates such as 30 Feb are NULL too (strict calendar check).
    """
    shaped = F.regexp_extract(line, SHAPED_TIME_REGEX, 1)
    return F.try_to_timestamp(F.nullif(shaped, F.lit("")), F.lit(TIME_PATTERN))


def method(line: Column) -> Column:
    return F.regexp_extract(line, METHOD_REGEX, 1)


def url(line: Column) -> Column:
    """The request target with its query string, shortest match up to ' HTTP'."""
    return F.regexp_extract(line, URL_REGEX, 1)


def protocol(line: Column) -> Column:
    """``HTTP/x.y`` when followed by a quote; '' otherwise (``HTTP/2`` included)."""
    return F.regexp_extract(line, PROTOCOL_REGEX, 1)


def int_token(line: Column, index: int) -> Column:
    """Token ``index`` as a 32-bit integer; NULL when missing, not an integer or out of range.

    ``try_cast`` ignores surrounding white space such as a carriage return.
    """
    return token(line, index).try_cast("int")


def status(line: Column) -> Column:
    return int_token(line, STATUS_TOKEN)


def size(line: Column) -> Column:
    return int_token(line, SIZE_TOKEN)


def account(line: Column) -> Column:
    """The account name that the client gave, as written; '-' if none."""
    return token(line, ACCOUNT_TOKEN)


def request_fields(line: Column) -> list[Column]:
    """The seven typed request columns of a line, aliased by name."""
    return [
        client_ip(line).alias("ip"),
        event_time(line).alias("timestamp"),
        method(line).alias("method"),
        url(line).alias("url"),
        protocol(line).alias("protocol"),
        status(line).alias("status"),
        size(line).alias("size"),
    ]


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def strip_line_ending(text: Column) -> Column:
    """Removes the line ending a topic message carries (any trailing CR and LF)."""
    return F.rtrim(text, F.lit("\r\n"))


def user_agent(line: Column) -> Column:
    """The user agent that ends a Combined-format line, as written; '' for lines without one."""
    return F.regexp_extract(line, r'"[^"]*" "([^"]*)"\r*\z', 1)
