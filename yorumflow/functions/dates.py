"""Per-source review dates turned into comparable day keys.

Every source writes dates differently.  Each helper returns a ``date_key``
string, compared as text against the cutoff written ``yyyy-MM-dd``, and a
nullable ``review_date``.  The key is kept textual on purpose: malformed keys
such as ``2023-00-05`` must still compare character by character.
All helpers are native Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yorumflow.schemas import DEFAULT_CUTOFF

# Turkish month names, January to December, and their two-digit numbers.
TURKISH_MONTHS = {
    "Ocak": "01", "Şubat": "02", "Mart": "03", "Nisan": "04", "Mayıs": "05", "Haziran": "06",
    "Temmuz": "07", "Ağustos": "08", "Eylül": "09", "Ekim": "10", "Kasım": "11", "Aralık": "12",
}


def valid_day(key: Column) -> Column:
    """``key`` as a date when it is a real ``yyyy-MM-dd`` date, else NULL."""
    return F.when(key.rlike(r"^\d{4}-\d{2}-\d{2}$"), key.try_cast("date"))


def iso_day(raw: Column) -> tuple[Column, Column]:
    """HepsiBurada: the first ten characters of an ISO stamp, no zone shift."""
    key = F.substring(raw, 1, 10)
    return key, valid_day(key)


def _tokens(raw: Column) -> Column:
    # Split on any Unicode white space, as str.split() does.
    return F.regexp_extract_all(raw, F.lit(r"(?U)\S+"), 0)


def turkish_date(raw: Column) -> tuple[Column, Column]:
    """Amazon: ``[Country] D MonthName YYYY ...`` sentences.

    One leading non-numeric word is skipped; then day, month name and year.
    A one-character day gets a leading zero, an unknown month becomes ``00``,
    and an absent element gives the default cutoff date (so it is never new).
    Too few words give a NULL key.
    """
    toks = _tokens(raw)
    first = F.try_element_at(toks, F.lit(1))
    i = F.when(first.rlike(r"^\p{N}+$"), F.lit(1)).otherwise(F.lit(2))
    day = F.try_element_at(toks, i)
    month = F.try_element_at(toks, i + 1)
    year = F.try_element_at(toks, i + 2)
    months = F.create_map(*[F.lit(x) for kv in TURKISH_MONTHS.items() for x in kv])
    month_no = F.coalesce(F.try_element_at(months, month), F.lit("00"))
    day2 = F.when(F.length(day) == 1, F.concat(F.lit("0"), day)).otherwise(day)
    key = F.when(raw.isNull(), F.lit(DEFAULT_CUTOFF)).otherwise(
        F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
               F.concat_ws("-", year, month_no, day2))
    )
    return key, valid_day(key)


def dayfirst_date(raw: Column) -> tuple[Column, Column]:
    """N11: characters 1-2, 4-5 and 7-10 of the first word are day, month, year.

    The separators are ignored.  The key is NULL (a rejected date) unless the
    parts form a real date.
    """
    word = F.regexp_extract(raw, r"^(?U)\s*(\S+)", 1)
    day = F.substring(word, 1, 2)
    month = F.substring(word, 4, 2)
    year = F.substring(word, 7, 4)
    candidate = F.concat_ws("-", year, month, day)
    parsed = valid_day(candidate)
    key = F.when(parsed.isNotNull(), candidate)
    return key, parsed


_ZONED = r"^\d{4}-\d{2}-\d{2}[T ].*([zZ]|[+-]\d{2}(:?\d{2}(:?\d{2}(\.\d+)?)?)?)$"
_LOCAL = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def iso_timestamp(raw: Column) -> tuple[Column, Column, Column]:
    """Trendyol: zone-less ISO timestamps compared with a day cutoff.

    The key is the day alone at exact midnight and ``yyyy-MM-ddTHH:mm:ss``
    (with any fraction as written) otherwise, so ``key > cutoff`` holds
    exactly when the instant is after the cutoff day's midnight.  Returns
    (key, day, reject reason); zoned or unreadable values are rejected.
    """
    ts = F.when(raw.rlike(_LOCAL), raw.try_cast("timestamp_ntz"))
    frac = F.regexp_extract(raw, r"(\.\d+)$", 1)
    # Built from the text: formatting would pass through the session's time zone.
    clock = F.rpad(F.substring(raw, 12, 8), 8, ":00")
    clock = F.when(F.length(raw) <= 10, F.lit("00:00:00")).otherwise(clock)
    midnight = (clock == "00:00:00") & (F.regexp_replace(frac, r"[.0]", "") == "")
    day = F.substring(raw, 1, 10)
    key = F.when(midnight, day).otherwise(F.concat(day, F.lit("T"), clock, frac))
    reason = (
        F.when(raw.isNull(), F.lit("bad_date"))
        .when(raw.rlike(_ZONED), F.lit("zoned_timestamp"))
        .when(ts.isNull(), F.lit("bad_date"))
    )
    ok = reason.isNull()
    return F.when(ok, key), F.when(ok, F.to_date(ts)), reason
