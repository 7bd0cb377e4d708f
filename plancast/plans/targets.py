"""Target jobs: seed the editable targets table, read it, apply and save
the planning grid's edits, and audit the saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import forecast as fc
from plancast.operators import outlook
from plancast.operators import revenue as ops
from plancast.operators import targets as tg
from plancast.sources import tables
from plancast.sources.targets_table import TargetsTable
from plancast.session import fresh_folder, job_folder, stored

DEFAULT_HORIZON = 4


def seeded_table(spark: SparkSession, sales: DataFrame, path: str | None = None) -> TargetsTable:
    """Seed a targets table from ``sales`` (at ``path``, or a fresh folder)."""
    table = TargetsTable(spark, path or fresh_folder(spark, "targets"))
    table.replace_all(tg.seed_rows(sales))
    return table


def saved_rows(spark: SparkSession, sales: DataFrame, path: str | None) -> DataFrame:
    """The targets table saved at ``path``; without a path, the seed rows of ``sales``."""
    if path is None:
        return tg.seed_rows(sales)
    table = TargetsTable.open(spark, path)
    if table is None:
        raise ValueError(f"no targets table at {path}")
    return table.read()


def seed_targets(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Replace the targets table (default: the application's ``targets``
    table) with every region's future targets; earlier edits are gone."""
    table = seeded_table(spark, tables.monthly_sales(spark, folder), path or job_folder(spark, "targets"))
    return table.read()


def read_targets(
    spark: SparkSession, folder: str, region: str = "Metro/Central", path: str | None = None
) -> DataFrame:
    """One region's editable targets, from the table saved at ``path`` or else as seeded."""
    if path is not None and (table := TargetsTable.open(spark, path)):
        return tg.read_region(table.read(region), region)
    return tg.read_region(saved_rows(spark, tables.monthly_sales(spark, folder), path), region)


def next_targets(
    spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, region: str | None = None
) -> DataFrame:
    return tg.next_targets(tg.seed_rows(tables.monthly_sales(spark, folder)), h, region)


def latest_accepted_save(edits: DataFrame) -> int | None:
    """The most recent valid save: the default save of the single-save jobs."""
    row = (
        tg.save_verdicts(edits)
        .where(F.col("reason").isNull())
        .orderBy(F.col("saved_at").desc(), F.col("save_id").desc())
        .select("save_id")
        .first()
    )
    return None if row is None else int(row[0])


VERDICT_SCHEMA = (
    "save_id bigint, saved_at timestamp_ntz, editor string, rows bigint, region string, reason string"
)


def _verdict(spark: SparkSession, edits: DataFrame, save_id: int):
    """The verdict row of one save (reason NULL when it is valid), or None
    for an unknown save id.  The row is kept, for planners, under the save's
    id; it is one row, so it is written from the driver."""
    row = tg.save_verdicts(edits.where(F.col("save_id") == F.lit(save_id))).first()
    if row is not None:
        spark.createDataFrame([tuple(row)], VERDICT_SCHEMA).write.mode("overwrite").parquet(
            job_folder(spark, f"save_reports/save_id={save_id}")
        )
    return row


def apply_target_edits(
    spark: SparkSession, folder: str, save_id: int | None = None, path: str | None = None
) -> DataFrame:
    """The target rows of one save's region after applying it (default: the
    latest valid save) to the table saved at ``path`` or else to the seed; no
    rows when the save is rejected, whose reason is reported."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    if save_id is None:
        save_id = latest_accepted_save(edits)
    rows = saved_rows(spark, sales, path)
    if save_id is None:
        return rows.limit(0)
    _verdict(spark, edits, save_id)
    return tg.apply_save(rows, edits, save_id)


def save_targets(spark: SparkSession, folder: str, save_id: int | None = None, path: str | None = None) -> DataFrame:
    """Apply one save and write it back over its region's partition only; a
    rejected save changes nothing.  A table that ``path`` holds already keeps its
    earlier saves; otherwise it is seeded first.  Returns the whole table."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    if save_id is None:
        save_id = latest_accepted_save(edits)
    table = (TargetsTable.open(spark, path) if path else None) or seeded_table(spark, sales, path)
    verdict = None if save_id is None else _verdict(spark, edits, save_id)
    if verdict is None or verdict["reason"] is not None:
        return table.read()
    region = verdict["region"]
    return table.replace_region(region, tg.apply_save(table.read(region), edits, save_id))


def rejected_target_saves(spark: SparkSession, folder: str) -> DataFrame:
    return tg.rejected_saves(tables.target_edits(spark, folder))


def target_save_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return tg.arrival_delay(tables.target_edits(spark, folder))


def current_targets(sales: DataFrame, edits: DataFrame) -> DataFrame:
    """The targets after every accepted save, as the replay leaves them.  Edits are
    read once, and their winners, a row per edited region and month, are written
    for the steps that follow."""
    rows = stored(tg.distinct_edits(edits), "edits")
    return tg.overlaid(tg.seed_rows(sales), stored(tg.winning_edits(tg.accepted_edits(rows)), "winning-edits"))


def draft_target_edits(
    spark: SparkSession, folder: str, h: int = 12, editor: str = "forecast_draft", path: str | None = None
) -> DataFrame:
    """Propose the forecast as target wherever a region has both.  The drafts are
    also written, as one save per region in the form of ``target_edits``, to
    ``path`` (default: the application's ``draft_edits``); no target changes."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    forecast = fc.forecast_predict(fc.forecast_fit(fc.observations(ops.revenue_view(sales))), h)
    drafts = stored(tg.draft_targets(current_targets(sales, edits), forecast), "drafts")
    last = edits.agg(F.max("save_id")).first()[0] or 0
    now = F.current_timestamp().cast("timestamp_ntz")
    tg.drafts_as_edits(drafts, last + 1, now, editor).write.mode("overwrite").parquet(path or job_folder(spark, "draft_edits"))
    return drafts


def edited_vs_seeded_targets(spark: SparkSession, folder: str) -> DataFrame:
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    return tg.edited_vs_seeded(tg.seed_rows(sales), current_targets(sales, edits))


def target_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every target of each region and month, seeded or saved, with its editor and the
    time it held, so that the targets of any day can be read from it."""
    rows = stored(tg.distinct_edits(tables.target_edits(spark, folder)), "edits")
    accepted = stored(tg.accepted_edits(rows), "accepted-edits")
    return tg.target_history(tg.seed_rows(tables.monthly_sales(spark, folder)), accepted)


def year_outlook(spark: SparkSession, folder: str, year: int = 2026, model: DataFrame | None = None) -> DataFrame:
    """Each region's revenue of a whole year, actual months plus forecast months,
    beside the year's targets as planners last saved them.  With a stored ``model`` nothing is fitted."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    model = fc.forecast_fit(fc.observations(ops.revenue_view(sales))) if model is None else model
    return outlook.year_outlook(sales, model, current_targets(sales, edits), year)


def forecast_vs_target(spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    sales = tables.monthly_sales(spark, folder)
    forecast = fc.forecast_predict(fc.forecast_fit(fc.observations(ops.revenue_view(sales))), h)
    return outlook.forecast_vs_target(forecast, tg.next_targets(tg.seed_rows(sales), h))


def target_forecast_gap(
    spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, threshold: float = 0.2
) -> DataFrame:
    """Edited targets of the next ``h`` months that stray from the forecast
    by more than ``threshold`` of it, or fall outside its bounds."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    forecast = fc.forecast_predict(fc.forecast_fit(fc.observations(ops.revenue_view(sales))), h)
    matched = outlook.forecast_vs_target(forecast, tg.next_targets(current_targets(sales, edits), h))
    return outlook.target_forecast_gap(matched, threshold)


def host_forecast_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    decoded = outlook.decode_series(tables.host_forecasts(spark, folder))
    return outlook.host_forecast_vs_target(decoded, tg.seed_rows(tables.monthly_sales(spark, folder)))


def region_outlook(
    spark: SparkSession, folder: str, region: str | None = None, h: int = DEFAULT_HORIZON,
    path: str | None = None, model: DataFrame | None = None,
) -> DataFrame:
    """History against the loaded plan, then the forecast against the
    edited targets' next ``h`` rows; all regions when ``region`` is None.

    Targets come from the table saved at ``path``, or else from the seed and all
    accepted saves.  With a stored ``model`` nothing is fitted."""
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    rev = ops.revenue_view(sales)
    history = ops.actual_vs_target(rev, ops.target_plan(sales), region)
    if model is None:
        model = fc.forecast_fit(fc.observations(ops.region_filter(rev, region)))
    elif region is not None:
        model = model.where(F.col("series") == F.lit(region))
    forecast = fc.forecast_predict(model, h)
    current = current_targets(sales, edits) if path is None else saved_rows(spark, sales, path)
    upcoming = tg.next_targets(current, h, region)
    return outlook.region_outlook(history, forecast, upcoming, region)
