"""Scalar column expressions used across the jobs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Alpha channel of every store marker on the map.
MARKER_ALPHA = 140
# Marker area scale: radius = revenue * MARKER_SCALE / map_zoom ** 2.
MARKER_SCALE = 3000
# Map zoom range and the zoom level above which the map steps one level out.
MIN_ZOOM, MAX_ZOOM, ZOOM_STEP_ABOVE = 1, 21, 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_timestamp(month: Column | str) -> Column:
    """A date as a zone-less timestamp at midnight; the day is kept."""
    return _col(month).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """Midnight on the first day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def net_revenue(gross: Column | str, cost: Column | str) -> Column:
    """Gross sale minus cost of sale, exact decimal, never floored."""
    return _col(gross) - _col(cost)


def share_of_total(pct: Column | str, total: Column | str) -> Column:
    """A store's share of its region's revenue, unrounded; NULL share gives NULL."""
    return _col(pct).cast("double") * _col(total).cast("double")


def store_label(store_id: Column | str) -> Column:
    """Display name of a store: 'Store #' and the decimal digits of its id."""
    return F.concat(F.lit("Store #"), _col(store_id).cast("string"))


def store_colour(name: Column | str) -> Column:
    """A fill colour stable per name: red, green and blue from the name's MD5
    digest, then the fixed marker alpha."""
    digest = F.md5(_col(name).cast("string"))
    channels = [F.conv(F.substring(digest, i, 2), 16, 10).cast("int") for i in (1, 3, 5)]
    return F.array(*channels, F.lit(MARKER_ALPHA))


def view_zoom(span: Column | str) -> Column:
    """Zoom level that fits a span of degrees: floor(log2(360 / span)) within
    1 to 21, and 21 when the span is below 360 / 2**20 (zero included)."""
    s = _col(span)
    raw = F.floor(F.log2(F.lit(360.0) / s)).cast("int")
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(s < F.lit(360.0 / 2**20), F.lit(MAX_ZOOM))
        .otherwise(F.least(F.lit(MAX_ZOOM), F.greatest(F.lit(MIN_ZOOM), raw)))
    )


def zoom_step(zoom: Column | str) -> Column:
    """Map zoom: one level out when the fitted zoom exceeds 5."""
    z = _col(zoom)
    return F.when(z > ZOOM_STEP_ABOVE, z - 1).otherwise(z)


def marker_radius(revenue: Column | str, map_zoom: Column | str) -> Column:
    """Marker radius: revenue * 3000 / map_zoom squared; NULL when either is NULL."""
    z = _col(map_zoom).cast("double")
    return _col(revenue).cast("double") * F.try_divide(F.lit(float(MARKER_SCALE)), z * z)


def marker_position(lon: Column | str, lat: Column | str) -> Column:
    """[lon, lat], longitude first; NULL when either is NULL."""
    lo, la = _col(lon), _col(lat)
    return F.when(lo.isNull() | la.isNull(), F.lit(None)).otherwise(
        F.array(lo.cast("double"), la.cast("double"))
    )


def longitude_fraction(lon: Column | str) -> Column:
    """How far east a longitude lies on a web map of the world, from 0 to 1."""
    return (_col(lon) + 180) / 360


def latitude_fraction(lat: Column | str) -> Column:
    """How far south a latitude lies on a square web map (Mercator); below 0 or above 1 near the poles."""
    la = _col(lat)
    north = F.asinh(F.tan(F.radians(F.abs(la)))) * F.signum(la)
    return (1 - north / F.pi()) / 2


def map_tile(fraction: Column, zoom: int) -> Column:
    """Number of the tile that a place falls in at ``zoom``, where 2^zoom tiles span the map."""
    return F.least(F.greatest(F.floor(fraction * 2**zoom), F.lit(0)), F.lit(2**zoom - 1)).cast("int")


def series_region(series: Column | str) -> Column:
    """Region name of a forecast series key.

    The key is trimmed of surrounding white space; if what is left is a JSON
    string literal its decoded text is returned (escapes resolved), otherwise
    the key as it was.  Quoted and unquoted forms of a name give the same
    region; Unicode form is left as written.
    """
    raw = _col(series)
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    parsed = F.try_parse_json(trimmed)
    is_text = (
        # the parser ignores what follows the closing quote, so the form is checked here
        trimmed.rlike(r'^"(?:[^"\\]++|\\.)*+"\z') & parsed.isNotNull() & (F.schema_of_variant(parsed) == F.lit("STRING"))
    )
    return F.when(is_text, F.variant_get(parsed, "$", "string")).otherwise(raw)


def canonical_region_text(value: str | None) -> str | None:
    """NFKC form, case-folded, trimmed, white-space runs made one space, and
    spaces beside '/' removed."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).casefold().strip()
    text = re.sub(r"\s+", " ", text)
    return re.sub(r" ?/ ?", "/", text)


def _canonicaliser():
    # Built in a closure so the function travels to Python workers by value
    # and workers need not have this package installed.
    def canonical(values: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        def one(v):
            text = ud.normalize("NFKC", v).casefold().strip()
            return re_.sub(r" ?/ ?", "/", re_.sub(r"\s+", " ", text))

        return values.map(one, na_action="ignore")

    return F.pandas_udf(canonical, T.StringType())


_canonical_region_udf = _canonicaliser()


def canonical_region(region: Column | str) -> Column:
    """Canonical spelling of a region name, for finding near-duplicate names.

    Unicode normalisation has no built-in Spark expression, so this is an
    Arrow-batched pandas UDF; callers apply it to distinct names, not rows.
    """
    return _canonical_region_udf(_col(region))
