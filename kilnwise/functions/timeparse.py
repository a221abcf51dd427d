"""Parsing of the historian's mixed reading-time texts.

The export mixes ``2022-03-09 12:43:05``, ``2022.03.09 12:43:05``, unpadded
minute-only ``2022.3.9 12:43`` and fractional ``2022-03-09 12:43:05.250``.
A text is a time when, after trimming white space, it is a date Y-M-D or
Y.M.D (four-digit year, one- or two-digit month and day), one space, and a
time H:MM or H:MM:SS with an optional fraction of up to six digits that
names a real calendar time. Only the dots of the date act as separators, so
fractions survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full shape of an accepted reading time; the date separator must repeat.
TIME_PATTERN = r"^\d{4}([-.])\d{1,2}\1\d{1,2} \d{1,2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"


def parse_tag_min(col: Column) -> Column:
    """``timestamp_ntz`` of an accepted text, NULL for anything else.

    The shape check comes first; ``try_cast`` then rejects impossible
    calendar values such as 30 February or hour 24.
    """
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    date_part = F.translate(F.substring_index(text, " ", 1), ".", "-")
    time_part = F.substring_index(text, " ", -1)
    canonical = F.concat(date_part, F.lit(" "), time_part)
    return F.when(text.rlike(TIME_PATTERN), canonical.try_cast("timestamp_ntz"))
