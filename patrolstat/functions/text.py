"""Text repair and parsing expressions for the raw export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts of the export (one datetime pattern with a section for each)
# and the text shape they may take: one- or two-digit fields, a four-digit year,
# two-digit minutes and seconds, a 12-hour clock with AM/PM or an ISO date with T
# or a blank.
_TS_LAYOUTS = "[M/d/yyyy h:mm:ss a][yyyy-M-d'T'H:mm:ss][yyyy-M-d H:mm:ss] XXX"
_TS_SHAPE = (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$"
             r"|^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}:\d{2}$")
_EPOCH_NTZ = "1970-01-01 00:00:00"
_WHOLE = r"^([+-]?\d+)(?:\z|\.0*$)"
_FLAG_TRUE = ("true", "True")
_FLAG_FALSE = ("false", "False")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space characters that outer trimming removes (those of the regex class \s).
_WHITE_SPACE = " \t\n\r\f\u000b"


def clean_text(c) -> Column:
    """Strip leading and trailing white space (tabs included); empty text is NULL.

    `btrim` with an explicit character set removes tabs and line breaks too,
    without running a regular expression over every value.
    """
    s = F.btrim(_col(c), F.lit(_WHITE_SPACE))
    return F.when(s != "", s)


def parse_flag(c, true_tokens=_FLAG_TRUE, false_tokens=_FLAG_FALSE) -> Column:
    """Boolean from listed tokens only; anything else (Y, TRUE, NULL) is NULL."""
    s = F.btrim(_col(c), F.lit(_WHITE_SPACE))
    return (F.when(s.isin(*true_tokens), F.lit(True))
            .when(s.isin(*false_tokens), F.lit(False)))


def whole_number(c) -> Column:
    """Integer from text such as '0111' or '35.0'; other text is NULL."""
    return F.regexp_extract(F.btrim(_col(c), F.lit(_WHITE_SPACE)), _WHOLE, 1).try_cast("int")


def nan_to_null(c) -> Column:
    """NaN becomes NULL, everything else is kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def parse_timestamp(c) -> Column:
    """Zone-less timestamp from 'M/d/yyyy h:mm:ss AM' or ISO 'yyyy-MM-dd[T ]HH:mm:ss'.

    Outer white space is ignored; text of another layout, impossible dates
    (February 30), hours (25, or 0 on the 12-hour clock) or minutes give
    NULL. The text is parsed with a fixed zero offset appended and the
    resulting seconds are added to the zone-less epoch, so the session time
    zone (daylight saving gaps included) never shifts a value. The layout
    check keeps field widths as written (one or two digits, four-digit year).
    The expression stays small, which keeps the projection that types all
    columns inside one JIT-compiled generated method.
    """
    s = F.btrim(_col(c), F.lit(_WHITE_SPACE))
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit(_TS_LAYOUTS))
    seconds = F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.when(s.rlike(_TS_SHAPE), F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + seconds)
