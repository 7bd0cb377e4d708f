"""Editable targets: seeding, the planning grid's saves, and their replay.

A *save* is one press of Save in the planning grid: rows of ``target_edits``
sharing a ``save_id``, each an ``upsert`` (set a month's target) or a
``delete`` (remove the month).  A save is validated as a whole before it
changes anything; rows repeated with the same (save_id, edit_seq) are copies
and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plancast.functions.columns import month_timestamp
from plancast.operators.revenue import is_future, region_filter
from plancast.session import stored

TARGET_COLUMNS = ["region", "month", "target_revenue"]
UPSERT, DELETE = "upsert", "delete"
# Rejection reasons, in the order they are checked.
REASONS = ["null_key", "unknown_op", "missing_target", "repeated_month", "mixed_regions"]


def seed_rows(sales: DataFrame) -> DataFrame:
    """Future targets of every named region: a target, no sale, no cost, and
    a non-NULL region.  Spellings are kept exactly; repeats stay repeated."""
    return sales.where(is_future() & F.col("region").isNotNull()).select(*TARGET_COLUMNS)


SEED_TARGETS_SQL = """
SELECT region, month, target_revenue FROM monthly_sales
WHERE target_revenue IS NOT NULL AND gross_sale IS NULL AND sales_cost IS NULL AND region IS NOT NULL
"""


def read_region(targets: DataFrame, region: str) -> DataFrame:
    """One region's target rows for the grid, by month with NULL months last."""
    return (
        region_filter(targets, region)
        .select("month", "target_revenue")
        .orderBy(F.col("month").asc_nulls_last(), F.col("target_revenue").asc_nulls_last())
    )


def next_targets(targets: DataFrame, periods: int, region: str | None = None) -> DataFrame:
    """The ``periods`` earliest target rows of each region (rows, not months),
    NULL months last, ties broken by target.  Spark plans the rank filter as a
    window group limit, so each map task forwards at most ``periods`` rows per
    region before the shuffle."""
    if int(periods) < 1:
        raise ValueError("periods must be at least 1")
    order = Window.partitionBy("region").orderBy(
        F.col("month").asc_nulls_last(), F.col("target_revenue").asc_nulls_last()
    )
    return (
        region_filter(targets, region)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= int(periods))
        .select(*TARGET_COLUMNS)
    )


NEXT_TARGETS_SQL = """
SELECT region, month, target_revenue FROM (
  SELECT region, month, target_revenue,
    row_number() OVER (PARTITION BY region ORDER BY month ASC NULLS LAST, target_revenue ASC NULLS LAST) AS rn
  FROM (SELECT region, month, target_revenue FROM monthly_sales
        WHERE target_revenue IS NOT NULL AND gross_sale IS NULL AND sales_cost IS NULL AND region IS NOT NULL)
) WHERE rn <= 4
"""


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Edit rows with copies of the same (save_id, edit_seq) removed."""
    return edits.dropDuplicates(["save_id", "edit_seq"])


def save_verdicts(edits: DataFrame) -> DataFrame:
    """One row per save: its time, editor, distinct rows, region (when it has
    exactly one) and the first rejection reason that applies, NULL when the
    save is valid."""
    rows = distinct_edits(edits)
    op = F.col("op")
    upsert = op == F.lit(UPSERT)
    checks = rows.groupBy("save_id").agg(
        F.min("saved_at").alias("saved_at"),
        F.min("editor").alias("editor"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("region").isNull() | F.col("month").isNull()).alias("null_keys"),
        F.count_if(op.isNull() | ~op.isin(UPSERT, DELETE)).alias("unknown_ops"),
        F.count_if(upsert & F.col("target_revenue").isNull()).alias("missing_targets"),
        F.count("month").alias("months"),
        F.count_distinct("month").alias("distinct_months"),
        F.count_distinct("region").alias("regions"),
        F.min("region").alias("region"),
    )
    failed = [
        F.col("null_keys") > 0,
        F.col("unknown_ops") > 0,
        F.col("missing_targets") > 0,
        F.col("months") > F.col("distinct_months"),
        F.col("regions") > 1,
    ]
    reason = F.when(failed[0], F.lit(REASONS[0]))
    for test, name in zip(failed[1:], REASONS[1:]):
        reason = reason.when(test, F.lit(name))
    return checks.select("save_id", "saved_at", "editor", "rows", "region", reason.alias("reason"))


def rejected_saves(edits: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Saves that fail validation, with the first reason that applies."""
    verdicts = save_verdicts(edits) if verdicts is None else verdicts
    return verdicts.where(F.col("reason").isNotNull()).select(
        "save_id", "saved_at", "editor", F.col("rows").cast("bigint"), "reason"
    )


def accepted_edits(edits: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Distinct edit rows of valid saves.  ``verdicts`` may be passed when
    already computed (``save_verdicts`` of the same edits)."""
    verdicts = save_verdicts(edits) if verdicts is None else verdicts
    ok = verdicts.where(F.col("reason").isNull()).select("save_id")
    return distinct_edits(edits).join(ok, "save_id", "left_semi")


def apply_edits(targets: DataFrame, edits: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Overlay accepted edits on target rows.

    For each (region, month) an accepted save touched, the last such save
    (by saved_at, then save_id) decides: an upsert leaves one row with its
    target, a delete leaves none.  Untouched rows stay as they are, repeats
    included.  The winner is a max over (saved_at, save_id) per key, an
    aggregate that combines partially, so a region holding a large share of
    all saves does not land in one task.
    """
    return overlaid(targets, winning_edits(accepted_edits(edits, verdicts)))


def winning_edits(accepted: DataFrame) -> DataFrame:
    """For each region and month the last accepted edit."""
    return accepted.groupBy("region", "month").agg(
        F.max(F.struct("saved_at", "save_id", "op", "target_revenue")).alias("last")
    )


def overlaid(targets: DataFrame, winners: DataFrame) -> DataFrame:
    """Target rows with the winning edits in their place.  ``winners`` is read twice."""
    kept = targets.join(winners.select("region", "month"), ["region", "month"], "left_anti")
    upserts = winners.where(F.col("last.op") == F.lit(UPSERT)).select(
        "region", "month", F.col("last.target_revenue").alias("target_revenue")
    )
    return kept.select(*TARGET_COLUMNS).unionByName(upserts)


def target_history(seeded: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every target that a region and month has had, with its save and how long it held.

    ``seeded`` rows come from no save.  The next accepted edit of the same region
    and month ends a value, also when it sets the same figure; a value that holds
    has no end.  ``accepted`` is read twice.
    """
    by_time = Window.partitionBy("region", "month").orderBy("saved_at", "save_id")
    edits = accepted.select(
        "region", "month", "target_revenue", "save_id", "editor", F.col("saved_at").alias("valid_from"), "op",
        F.lead("saved_at").over(by_time).alias("valid_to"), F.lead("save_id").over(by_time).alias("ended_by"),
    )
    first = accepted.groupBy("region", "month").agg(F.min(F.struct("saved_at", "save_id")).alias("end"))
    seeds = seeded.join(first, ["region", "month"], "left").select(
        *TARGET_COLUMNS, F.lit(None).cast("bigint").alias("save_id"), F.lit(None).cast("string").alias("editor"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("end.saved_at").alias("valid_to"), F.col("end.save_id").alias("ended_by"),
    )
    return seeds.unionByName(edits.where(F.col("op") == F.lit(UPSERT)).drop("op"))


def apply_save(targets: DataFrame, edits: DataFrame, save_id: int) -> DataFrame:
    """The resulting target rows of one save's region; no rows when the save
    is rejected (or unknown)."""
    one = edits.where(F.col("save_id") == F.lit(save_id))
    verdict = save_verdicts(one).where(F.col("reason").isNull()).select("region")
    region_rows = targets.join(verdict, "region", "left_semi")
    return apply_edits(region_rows, one).join(verdict, "region", "left_semi").select(*TARGET_COLUMNS)


def draft_targets(targets: DataFrame, forecast: DataFrame) -> DataFrame:
    """Months with both targets and a forecast: the targets' sum, the forecast,
    and the forecast in whole units as the proposed target."""
    current = targets.where(F.col("region").isNotNull() & F.col("month").isNotNull()).groupBy("region", "month").agg(
        F.sum("target_revenue").cast("decimal(28,2)").alias("current_target")
    )
    ahead = forecast.select(F.col("series").alias("region"), F.col("ts"), "forecast")
    rows = current.withColumn("ts", month_timestamp("month")).join(ahead, ["region", "ts"])
    return rows.select(
        "region", "month", "current_target", "forecast",
        F.round("forecast").cast("decimal(18,2)").alias("proposed_target"),
    )


def drafts_as_edits(drafts: DataFrame, first_save: int, saved_at: Column, editor: str) -> DataFrame:
    """Drafted targets as saved edits: an upsert for each month, and one save per
    region, numbered from ``first_save`` on with gaps."""
    saves = drafts.select("region").distinct()
    # written, so that a region keeps its number if a task runs again
    numbered = stored(saves.select("region", (F.lit(first_save) + F.monotonically_increasing_id()).alias("save_id")), "draft-saves")
    by_month = Window.partitionBy("region").orderBy("month")
    return drafts.withColumn("edit_seq", F.row_number().over(by_month)).join(numbered, "region").select(
        "save_id", "edit_seq", "region", "month", F.lit(UPSERT).alias("op"),
        F.col("proposed_target").alias("target_revenue"), saved_at.alias("saved_at"), saved_at.alias("arrived_at"),
        F.lit(editor).alias("editor"),
    )


def _micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, with no time
    zone involved (so daylight-saving changes never shift it)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts) if isinstance(ts, str) else ts)


def arrival_delay(edits: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How late each save's rows arrived, and whether a later save overtook it.

    ``overtaken`` asks whether any save with a later ``saved_at`` had a row
    arrive before this save's last row.  That is a suffix minimum over saves in
    time order; it is computed per time bucket of ``bucket_seconds`` (a window
    partitioned by bucket) and across buckets (a window over one row per
    bucket, bounded by the time span covered), so no task sees more than one
    bucket of saves.
    """
    per_save = edits.groupBy("save_id").agg(
        F.min("saved_at").alias("saved_at"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("region").alias("regions"),
        F.min("region").alias("any_region"),
    )
    keyed = per_save.withColumn("us", _micros("saved_at")).withColumn(
        "bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000))
    )
    later_in_bucket = Window.partitionBy("bucket").orderBy("us").rangeBetween(1, Window.unboundedFollowing)
    keyed = keyed.withColumn("later_first", F.min("first_arrival").over(later_in_bucket))
    buckets = keyed.groupBy("bucket").agg(F.min("first_arrival").alias("bucket_first"))
    later_buckets = Window.orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.withColumn("after_first", F.min("bucket_first").over(later_buckets)).select(
        "bucket", "after_first"
    )
    joined = keyed.join(buckets, "bucket")
    earliest_later = F.least(F.col("later_first"), F.col("after_first"))
    seconds = F.floor((_micros("last_arrival") - F.col("us")) / F.lit(1_000_000)).cast("bigint")
    return joined.select(
        "save_id",
        F.when(F.col("regions") == 1, F.col("any_region")).alias("region"),
        "saved_at", "first_arrival", "last_arrival",
        seconds.alias("delay_seconds"),
        F.coalesce(earliest_later < F.col("last_arrival"), F.lit(False)).alias("overtaken"),
    )


TARGET_SAVE_ARRIVAL_DELAY_SQL = """
WITH s AS (
  SELECT save_id, MIN(saved_at) AS saved_at, MIN(arrived_at) AS first_arrival,
         MAX(arrived_at) AS last_arrival, COUNT(DISTINCT region) AS regions, MIN(region) AS any_region
  FROM target_edits GROUP BY save_id
)
SELECT a.save_id, CASE WHEN a.regions = 1 THEN a.any_region END AS region,
  a.saved_at, a.first_arrival, a.last_arrival,
  CAST(floor(epoch_us(a.last_arrival) / 1e6 - epoch_us(a.saved_at) / 1e6) AS BIGINT) AS delay_seconds,
  EXISTS (SELECT 1 FROM s b WHERE b.saved_at > a.saved_at AND b.first_arrival < a.last_arrival) AS overtaken
FROM s a
"""


def _total(c: Column) -> Column:
    return F.sum(c).cast("decimal(28,2)")


def edited_vs_seeded(seeded: DataFrame, current: DataFrame) -> DataFrame:
    """Each (region, month) in either table: row counts, target totals and
    whether the month was added, removed, changed or is the same."""
    keyed = F.col("region").isNotNull() & F.col("month").isNotNull()
    s = seeded.where(keyed).groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("seeded_rows"), _total(F.col("target_revenue")).alias("seeded_total")
    )
    c = current.where(keyed).groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("current_rows"), _total(F.col("target_revenue")).alias("current_total")
    )
    both = s.join(c, ["region", "month"], "full")
    seeded_n = F.coalesce(F.col("seeded_rows"), F.lit(0))
    current_n = F.coalesce(F.col("current_rows"), F.lit(0))
    change = (
        F.when(seeded_n == 0, F.lit("added"))
        .when(current_n == 0, F.lit("removed"))
        .when(~F.col("seeded_total").eqNullSafe(F.col("current_total")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "region", "month",
        seeded_n.cast("bigint").alias("seeded_rows"),
        current_n.cast("bigint").alias("current_rows"),
        "seeded_total", "current_total", change.alias("change"),
    )


# Save validation in SQL: one row per save with its verdict (reason NULL when
# the save is valid).  Copies of (save_id, edit_seq) count once.
SAVE_VERDICTS_SQL = """
edits AS (SELECT DISTINCT ON (save_id, edit_seq) * FROM target_edits),
checks AS (
  SELECT save_id, MIN(saved_at) AS saved_at, MIN(editor) AS editor, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE region IS NULL OR month IS NULL) AS null_keys,
    COUNT(*) FILTER (WHERE op IS NULL OR op NOT IN ('upsert', 'delete')) AS unknown_ops,
    COUNT(*) FILTER (WHERE op = 'upsert' AND target_revenue IS NULL) AS missing_targets,
    COUNT(month) - COUNT(DISTINCT month) AS repeated_months,
    COUNT(DISTINCT region) AS regions, MIN(region) AS region
  FROM edits GROUP BY save_id
),
verdicts AS (
  SELECT save_id, saved_at, editor, rows, region,
    CASE WHEN null_keys > 0 THEN 'null_key' WHEN unknown_ops > 0 THEN 'unknown_op'
         WHEN missing_targets > 0 THEN 'missing_target' WHEN repeated_months > 0 THEN 'repeated_month'
         WHEN regions > 1 THEN 'mixed_regions' END AS reason
  FROM checks
)"""

REJECTED_TARGET_SAVES_SQL = f"""
WITH {SAVE_VERDICTS_SQL}
SELECT save_id, saved_at, editor, rows, reason FROM verdicts WHERE reason IS NOT NULL
"""

# Targets after every valid save: the last save touching a (region, month)
# decides it.
CURRENT_TARGETS_SQL = f"""
WITH {SAVE_VERDICTS_SQL},
seed AS ({SEED_TARGETS_SQL}),
valid AS (SELECT edits.* FROM edits JOIN verdicts USING (save_id) WHERE verdicts.reason IS NULL),
winners AS (
  SELECT region, month, max_by(op, (saved_at, save_id)) AS op,
         max_by(target_revenue, (saved_at, save_id)) AS target_revenue
  FROM valid GROUP BY region, month
)
SELECT region, month, target_revenue FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.region = s.region AND w.month = s.month)
UNION ALL
SELECT region, month, target_revenue FROM winners WHERE op = 'upsert'
"""

TARGET_HISTORY_SQL = f"""
WITH {SAVE_VERDICTS_SQL},
seed AS ({SEED_TARGETS_SQL}),
valid AS (SELECT edits.* FROM edits JOIN verdicts USING (save_id) WHERE verdicts.reason IS NULL)
SELECT s.region, s.month, s.target_revenue, NULL AS save_id, NULL AS editor, NULL AS valid_from,
  f.valid_to, f.ended_by
FROM seed s LEFT JOIN (
  SELECT region, month, MIN(saved_at) AS valid_to, arg_min(save_id, (saved_at, save_id)) AS ended_by
  FROM valid GROUP BY region, month
) f ON f.region = s.region AND f.month = s.month
UNION ALL
SELECT region, month, target_revenue, save_id, editor, saved_at, valid_to, ended_by FROM (
  SELECT *, lead(saved_at) OVER w AS valid_to, lead(save_id) OVER w AS ended_by
  FROM valid WINDOW w AS (PARTITION BY region, month ORDER BY saved_at, save_id)
) WHERE op = 'upsert'
"""

EDITED_VS_SEEDED_TARGETS_SQL = f"""
WITH seeded AS (
  SELECT region, month, COUNT(*) AS n, CAST(SUM(target_revenue) AS DECIMAL(28,2)) AS total
  FROM ({SEED_TARGETS_SQL}) WHERE region IS NOT NULL AND month IS NOT NULL GROUP BY region, month
), cur AS (
  SELECT region, month, COUNT(*) AS n, CAST(SUM(target_revenue) AS DECIMAL(28,2)) AS total
  FROM ({CURRENT_TARGETS_SQL}) WHERE region IS NOT NULL AND month IS NOT NULL GROUP BY region, month
)
SELECT COALESCE(s.region, c.region) AS region, COALESCE(s.month, c.month) AS month,
  COALESCE(s.n, 0) AS seeded_rows, COALESCE(c.n, 0) AS current_rows,
  s.total AS seeded_total, c.total AS current_total,
  CASE WHEN s.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed'
       WHEN s.total IS DISTINCT FROM c.total THEN 'changed' ELSE 'same' END AS change
FROM seeded s FULL OUTER JOIN cur c ON s.region = c.region AND s.month = c.month
"""

# The latest valid save applied to its region (the default save of the
# single-save jobs), and the whole table after saving it.
_LATEST_SAVE_SQL = f"""
WITH {SAVE_VERDICTS_SQL},
seed AS ({SEED_TARGETS_SQL}),
latest AS (
  SELECT save_id, region FROM verdicts WHERE reason IS NULL
  ORDER BY saved_at DESC, save_id DESC LIMIT 1
),
one AS (SELECT edits.* FROM edits JOIN latest USING (save_id)),
applied AS (
  SELECT s.region, s.month, s.target_revenue FROM seed s JOIN latest l ON s.region = l.region
  WHERE NOT EXISTS (SELECT 1 FROM one WHERE one.month = s.month)
  UNION ALL
  SELECT region, month, target_revenue FROM one WHERE op = 'upsert'
)"""

APPLY_TARGET_EDITS_SQL = f"""
{_LATEST_SAVE_SQL}
SELECT region, month, target_revenue FROM applied
"""

SAVE_TARGETS_SQL = f"""
{_LATEST_SAVE_SQL}
SELECT region, month, target_revenue FROM seed WHERE region NOT IN (SELECT region FROM latest)
UNION ALL
SELECT region, month, target_revenue FROM applied
"""

READ_TARGETS_SQL = f"""
SELECT month, target_revenue FROM ({SEED_TARGETS_SQL})
WHERE region = 'Metro/Central'
ORDER BY month ASC NULLS LAST, target_revenue ASC NULLS LAST
"""


# The fixed columns of the region outlook for all regions at horizon 4:
# history (actuals against the loaded plan) and the forecast months matched
# in full with each region's four earliest current targets (forecast values
# are left out).
REGION_OUTLOOK_TIMELINE_SQL = f"""
WITH current_targets AS ({CURRENT_TARGETS_SQL}),
next_rows AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month, target_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY month ASC NULLS LAST,
                                 target_revenue ASC NULLS LAST) AS rn
    FROM current_targets
  ) WHERE rn <= 4
), last_months AS (
  SELECT region, MAX(date_trunc('month', month)) AS last_month
  FROM monthly_sales
  WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL AND month IS NOT NULL
  GROUP BY region
), ahead AS (
  SELECT l.region, CAST(l.last_month + to_months(CAST(k.range AS INTEGER)) AS TIMESTAMP) AS month
  FROM last_months l JOIN range(1, 5) k ON TRUE
), history AS (
  SELECT a.region, a.month, a.actual, p.target_revenue AS target
  FROM (SELECT region, CAST(month AS TIMESTAMP) AS month, CAST(gross_sale - sales_cost AS DECIMAL(19,2)) AS actual
        FROM monthly_sales WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL) a
  LEFT JOIN monthly_sales p ON p.region = a.region AND CAST(p.month AS TIMESTAMP) = a.month
)
SELECT region, month, actual, target FROM history
UNION ALL
SELECT COALESCE(f.region, t.region), COALESCE(f.month, t.month), CAST(NULL AS DECIMAL(19,2)), t.target_revenue
FROM ahead f FULL OUTER JOIN next_rows t ON f.region = t.region AND f.month = t.month
"""
