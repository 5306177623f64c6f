"""Scalar column functions of the cleaning and mart layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian state codes of each macro-region; anything else is 'Unknown'.
REGION_STATES = {
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
UNKNOWN_REGION = "Unknown"

# Raw payment types and their display labels; anything else is 'Other'.
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
}
OTHER_PAYMENT = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_region(state: Column | str) -> Column:
    """Macro-region of a two-letter state code, by exact case-sensitive match."""
    state = _col(state)
    expr = None
    for region, states in REGION_STATES.items():
        cond = state.isin(states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(UNKNOWN_REGION)


def payment_label(kind: Column | str) -> Column:
    """Display label of a raw payment type; NULL and other spellings give 'Other'."""
    kind = _col(kind)
    expr = None
    for raw, label in PAYMENT_LABELS.items():
        cond = kind == raw
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_PAYMENT)


def _seconds_between(start: Column, end: Column) -> Column:
    # Wall-clock seconds between two local timestamps, free of time-zone shifts.
    return F.timestamp_diff("SECOND", start, end)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, floored (30 s early gives -1); NULL if either is NULL."""
    secs = _seconds_between(_col(start), _col(end))
    return ((secs - F.pmod(secs, F.lit(60))) / 60).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end as a double, negative when end is earlier."""
    return _seconds_between(_col(start), _col(end)) / F.lit(3600.0)


def calendar_day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar date of ``end`` minus calendar date of ``start``, in days."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def missing_to_zero(c: Column | str) -> Column:
    """NULL or NaN becomes 0.0; other doubles pass unchanged."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def clamp_non_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c)


def box_volume(length: Column | str, height: Column | str, width: Column | str) -> Column:
    """Product of three dimensions."""
    return _col(length) * _col(height) * _col(width)


def size_class(volume: Column | str) -> Column:
    """'Small' up to 1000, 'Medium' up to 10000, 'Large' above; NULL gives 'Unknown'."""
    v = _col(volume)
    return (
        F.when(v.isNull(), "Unknown")
        .when(v <= 1000, "Small")
        .when(v <= 10000, "Medium")
        .otherwise("Large")
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
