"""Access-log line grammar and typed fields.

A line looks like ``IP,[dd/Mon/yyyy:HH:mm:ss,METHOD URL HTTP/version,status``.
The grammar is unanchored: a line wrapped in extra text still matches, and
the first (leftmost) match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The access-log grammar.  Groups: 1 ip (IPv4 or an IPv6 shape), 2 request
# time, 3 HTTP method, 4 URL (lazy, so it may hold commas and spaces),
# 5 HTTP version, 6 status number.  Written without look-behind so that the
# same text also runs in RE2-based engines.
LOG_LINE_PATTERN = (
    r"(?:^|[^0-9])"
    r"((?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
    r"|(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})"
    r",\[((?:0[1-9]|[12]\d|3[01]|[1-9])/(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"
    r"/(?:\d\d){1,2}:(?:2[0-3]|[01]?\d):[0-5]\d:(?:[0-5]?\d|60)(?:[:.,]\d+)?)"
    r",(\w+) (.*?) HTTP/([+-]?\d*\.?\d+),([+-]?\d*\.?\d+)"
)

LOG_FIELDS = ("ip", "weblogdate", "http_method", "url", "http_version", "status_text")

# Request time format: day and hour with one or two digits, English
# three-letter month in any case, four-digit year.
LOG_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss"


# One pass of the grammar per line: the whole line is rewritten into its
# six groups, or into empty groups when the grammar matches nowhere.  The
# lazy prefix tries start positions left to right, so the groups are those
# of the leftmost match, exactly as a search for the grammar finds them.
# Only the wrapper's dots cross line breaks; the grammar's own dots keep
# their meaning.
_WHOLE_LINE = r"\A(?:(?s:.*?)" + LOG_LINE_PATTERN + r"(?s:.*)|(?s:.*))\z"
_SEP = "\u0001"
# Groups in the order ip, time, method, version, status, url.  The URL goes
# last: it is the only group that may hold the separator, and a split with
# a limit keeps the remainder whole.
_REWRITE = _SEP.join(["$1", "$2", "$3", "$5", "$6", "$4"])
_PARTS_ORDER = ("ip", "weblogdate", "http_method", "http_version", "status_text", "url")


def log_parts(message: Column | str) -> Column:
    """Array of the six captured groups, from a single regex pass.

    A line without a match gives six empty strings (a match always captures
    a non-empty address); a null line gives null.
    """
    c = F.col(message) if isinstance(message, str) else message
    return F.split(F.regexp_replace(c, _WHOLE_LINE, _REWRITE), _SEP, len(_PARTS_ORDER))


def log_fields_from_parts(parts: Column) -> tuple[Column, dict[str, Column]]:
    """The match flag and the six fields (null when unmatched) from ``log_parts``."""
    matched = F.coalesce(parts[0] != F.lit(""), F.lit(False))
    fields = {name: F.when(matched, parts[i]) for i, name in enumerate(_PARTS_ORDER)}
    return matched, {name: fields[name] for name in LOG_FIELDS}


def with_log_fields(df, message: str = "message", matched: str = "matched", extra=None):
    """Add ``matched`` and the six fields (null when unmatched) to ``df``.

    The grammar runs once per line into a helper column; the fields (and
    any ``extra`` columns derived from them: a function of the field
    columns returning a name-to-column dict) come out of a one-element
    ``inline``.  A filter on any of them then stays above the generator, so
    Catalyst cannot push it below and evaluate the regex a second time.
    """
    parts = df.withColumn("__parts", log_parts(message))
    hit, fields = log_fields_from_parts(F.col("__parts"))
    cols = {matched: hit, **fields}
    if extra is not None:
        cols.update(extra(cols))
    row = F.struct(*[v.alias(k) for k, v in cols.items()])
    keep = [c for c in df.columns]
    return parts.select(*keep, F.inline(F.array(row)))


def integer_part(number_text: Column | str) -> Column:
    """Integer part of a signed decimal text as int; null beyond int range.

    Read from the digits before the point, so no rounding through double can
    change it: ``'200.7'`` gives 200, ``'-0.5'`` gives 0, ``'.5'`` gives 0.
    """
    c = F.col(number_text) if isinstance(number_text, str) else number_text
    sign = F.regexp_extract(c, r"^([+-]?)", 1)
    digits = F.regexp_extract(c, r"^[+-]?(\d*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(r"^[+-]?\d*\.?\d+$"), whole.try_cast("int"))


def parse_log_time(weblogdate: Column | str) -> Column:
    """Request time as a UTC timestamp; null when it is not a real instant."""
    c = F.col(weblogdate) if isinstance(weblogdate, str) else weblogdate
    return F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT))
