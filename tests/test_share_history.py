"""Store shares over time against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from plancast.plans import stores
from plancast.sources import landing, tables

from .conftest import bag

HISTORY = "store_id long, region string, valid_from date, pct double"


def extended_in_python(history, statements):
    """Take each store's monthly statements in turn and keep those that say something new."""
    last = {}
    for store, region, pct, landed, path, line in statements:
        if store is not None:
            key = store, landed.date().replace(day=1)
            if key not in last or last[key][0] < (landed, path, line):
                last[key] = (landed, path, line), region, pct
    rows = defaultdict(list)
    for store, region, start, pct in history:
        rows[store].append((start, region, pct))
    for (store, start), (_, region, pct) in sorted(last.items()):
        own = rows[store]
        latest = max((s for s, _, _ in own if s <= start), default=None)
        if latest is None or any((r, p) != (region, pct) for s, r, p in own if s == latest):
            rows[store] = [x for x in own if x[0] != start] + [(start, region, pct)]
    return [(store, r, s, p) for store, own in rows.items() for s, r, p in own]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_extended_history_matches_plain_python(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    rows = landing.load_files(tables.all_landing_lines(spark, folder), landing.STORES).rows
    statements = [tuple(r) for r in rows.select("store_id", "region", "pct", "landed_at", "file_path", "line_no").collect()]
    want = bag(extended_in_python([tuple(r) for r in tables.store_share_history(spark, folder).collect()], statements))
    path = str(tmp_path / "history")
    assert bag(stores.extend_share_history(spark, folder, path).collect()) == want
    assert bag(stores.extend_share_history(spark, folder, path).collect()) == want
