"""Date handling for the never-parsed `event_ts` text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def sale_day(event_ts="event_ts") -> Column:
    """The date of a `yyyy-MM-dd HH:mm:ss` text holding a valid date and
    time, read with no time zone; any other value gives null."""
    c = F.col(event_ts) if isinstance(event_ts, str) else event_ts
    valid = c.rlike(EVENT_TS_TEXT) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(valid, F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
