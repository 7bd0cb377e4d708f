"""Column functions: scalar expressions the operators share.  All but the
region canonicaliser are built-in Spark expressions and stay in whole-stage
codegen."""

from plancast.functions.columns import (
    canonical_region,
    marker_position,
    marker_radius,
    month_timestamp,
    net_revenue,
    series_region,
    share_of_total,
    store_colour,
    store_label,
    view_zoom,
    zoom_step,
)

__all__ = [
    "canonical_region",
    "marker_position",
    "marker_radius",
    "month_timestamp",
    "net_revenue",
    "series_region",
    "share_of_total",
    "store_colour",
    "store_label",
    "view_zoom",
    "zoom_step",
]
