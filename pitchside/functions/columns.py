"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside the JVM and
mostly inside whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.0

# Epoch milliseconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.999,
# the range a calendar timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Spanish names of the five rating bands, 1 to 5 stars, as the dashboard shows them.
RATING_BANDS = ["Muy Malo", "Malo", "Neutro", "Bueno", "Muy Bueno"]

# Placeholder the fact table uses for absent text.
NO_DATA = "SinDato"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double column with NaN read as null (Spark orders NaN above every number)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def mentions_keyword(labels, keywords, ignore_case: bool = False) -> Column:
    """True when some keyword is a substring of the labels joined by single spaces.

    A keyword may span two labels (``ice cream`` matches ``['Shaved ice',
    'cream shop']``). Null and empty lists give false.
    """
    joined = F.array_join(col(labels), " ")
    words = list(keywords)
    if ignore_case:
        joined = F.lower(joined)
        words = [w.lower() for w in words]
    if not words:
        return F.lit(False)
    hit = reduce(or_, [joined.contains(w) for w in words])
    return F.coalesce(hit, F.lit(False))


def contains_literal_ci(text, needle: str) -> Column:
    """Case-insensitive literal containment; null text gives false."""
    return F.coalesce(F.lower(col(text)).contains(needle.lower()), F.lit(False))


def any_label_contains_ci(labels, needle: str) -> Column:
    """Some label contains ``needle`` literally, ignoring case; null list gives false."""
    n = needle.lower()
    return F.coalesce(F.exists(col(labels), lambda x: F.lower(x).contains(n)), F.lit(False))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance on a sphere of radius 6,371 km.

    ``2·R·atan2(√a, √(1−a))`` with ``a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlng/2)``.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlng = F.radians(col(lng2)) - F.radians(col(lng1))
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def in_box(lat, lng, anchor_lat, anchor_lng, km: float) -> Column:
    """Inclusive ±km box around an anchor: km/111 degrees of latitude and
    km/(111·cos(anchor latitude)) degrees of longitude, with no antimeridian wrap."""
    return ((F.abs(col(lat) - col(anchor_lat)) <= km / KM_PER_DEGREE)
            & (F.abs(col(lng) - col(anchor_lng))
               <= F.lit(km) / (KM_PER_DEGREE * F.cos(F.radians(col(anchor_lat))))))


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``timestamp_ntz``.

    Independent of the session time zone; null outside years 1 to 9999.
    """
    ms = col(ms)
    shifted = F.timestamp_add("MILLISECOND", ms,
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), shifted)


def epoch_s_to_date(seconds) -> Column:
    """Epoch seconds to the UTC calendar date, ignoring the session time zone."""
    s = col(seconds)
    return F.date_from_unix_date(F.floor(s / 86400).cast("int"))


def parse_day_first_date(text) -> Column:
    """Day-first ``d/M/yyyy`` text (one- or two-digit day and month) or a bare
    four-digit year to a date; anything else, including impossible dates, is null."""
    t = col(text)
    dmy = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))
    year = F.when(t.rlike(r"^\d{4}$"), F.try_to_date(t, "yyyy"))
    return F.coalesce(dmy, year)


def month_start(date) -> Column:
    return F.trunc(col(date), "month")


def rating_band(rating) -> Column:
    """The dashboard's band for a 1-5 star rating; null outside 1 to 5."""
    r = col(rating)
    expr = None
    for stars, label in enumerate(RATING_BANDS, start=1):
        expr = (F.when(r == stars, label) if expr is None
                else expr.when(r == stars, label))
    return expr


def is_valid_rating(rating) -> Column:
    return col(rating).between(1, 5)


def to_number(text, thousands: str | None = None) -> Column:
    """Lenient text-to-double: optional thousands separator removed first,
    anything that is not a number becomes null."""
    t = F.trim(col(text))
    if thousands:
        t = F.replace(t, F.lit(thousands), F.lit(""))
    return t.try_cast("double")


def try_double(text) -> Column:
    """Text to double, null when it is not a number."""
    return col(text).try_cast("double")


def trim_whitespace(text) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, new
    lines, and Unicode spaces such as the no-break space)."""
    return F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "")


def normalize_key(text) -> Column:
    """A matching key: surrounding white space removed and lower-cased."""
    return F.lower(trim_whitespace(text))


def title_case(text) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter,
    lower-case the rest: ``d.c. athletic`` gives ``D.C. Athletic``."""
    runs = F.regexp_extract_all(col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col(text).isNotNull(), F.array_join(cased, ""))


def has_content(text) -> Column:
    """Text that is non-null, not blank and not the absent-text placeholder."""
    t = col(text)
    return (t.isNotNull() & (trim_whitespace(t) != "") & (t != NO_DATA))
