"""Jobs that carry existing tables forward as files land, instead of rebuilding them.

``Planning`` is the state they share: the sales table, the editable targets
table and the stored forecast model, in one folder.  Without a ``path`` a job
sets up a state of its own from the tables folder; given the path of an earlier
run it continues from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import forecast as fc
from plancast.operators import outlook
from plancast.operators import revenue as ops
from plancast.operators import targets as tg
from plancast.plans import landing as files
from plancast.plans.forecasting import revenue_outlook_of
from plancast.plans.targets import current_targets
from plancast.session import fresh_folder, stored
from plancast.sources import landing, models, tables
from plancast.sources.sales_table import SalesTable
from plancast.sources.targets_table import TargetsTable

DEFAULT_HORIZON = 4
MODEL = "revenue_forecast"
REVENUE_VIEW = "plancast_current_revenue"


@dataclass
class Planning:
    """Sales, saved targets and forecast model that are kept from run to run."""

    spark: SparkSession
    root: str
    sales: SalesTable
    targets: TargetsTable

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Planning | None:
        """The state at ``root``, or None if it was never set up to the end."""
        sales, targets = SalesTable.open(spark, f"{root}/sales"), TargetsTable.open(spark, f"{root}/targets")
        return cls(spark, root, sales, targets) if sales and targets else None

    @classmethod
    def create(cls, spark: SparkSession, root: str, sales: SalesTable, targets: DataFrame) -> Planning:
        """A new state from the sales table at ``root`` and target rows, with a model fitted on the sales."""
        models.save_model(fc.fit_marked(fc.observations(ops.revenue_view(sales.read()))), root, MODEL)
        saved = TargetsTable(spark, f"{root}/targets")
        saved.replace_all(targets)
        return cls(spark, root, sales, saved)

    def model(self) -> DataFrame:
        return models.load_model(self.spark, self.root, MODEL)

    def revenue(self) -> DataFrame:
        """Net revenue of the sales table, as a view that other sessions can read."""
        return ops.register_revenue_view(self.spark, self.sales.path, REVENUE_VIEW)

    def merge_files(self, lines: DataFrame) -> DataFrame:
        return merge_files(self.sales, lines, f"{self.root}/reports")


def planning(spark: SparkSession, folder: str, path: str | None) -> Planning:
    """The state at ``path``; where there is none, one made from the tables folder with all saved edits."""
    if path is not None and (state := Planning.open(spark, path)):
        return state
    sales = tables.monthly_sales(spark, folder)
    root = path or fresh_folder(spark, "planning")
    targets = current_targets(sales, tables.target_edits(spark, folder))
    return Planning.create(spark, root, SalesTable.create(spark, f"{root}/sales", sales), targets)


def merge_files(self, lines: DataFrame) -> DataFrame:
        return merge_files(self.sales, lines, f"{self.root}/reports")


def planning(spark: SparkSession, folder: str, path: str | None) -> Planning:
    """The state at ``path``; where there is none, one made from the tables folder with all saved edits."""
    if path is not None and (state := Planning.open(spark, path)):
        return state
    sales = tables.monthly_sales(spark, folder)
    root = path or fresh_folder(spark, "planning")
    targets = current_targets(sales, tables.target_edits(spark, folder))
    return Planning.create(spark, root, SalesTable.create(spark, f"{root}/sales", sales), targets)


def landed_rows(lines: DataFrame, kind: landing.FileKind) -> landing.LoadResult:
    """Rows of the accepted files of one kind, and the rejected files.  Lines are split once, then read from files."""
    mine = lines.where(landing.file_kind("file_path") == kind.name)
    return landing.load_from_status(stored(landing.line_status(mine), f"{kind.name}-lines"), kind)


def merge_files(sales: SalesTable, lines: DataFrame, reports: str) -> DataFrame:
    """Merge landed sales files into the sales table and return the statements that took effect.

    A file with a bad header or line is left out whole.  ``reports`` gets the
    ``rejected_files`` with their reason, and ``rows_without_key``: rows of
    accepted files that lack a month or region, which no merge can place.
    """
    result = files.landed_rows(lines, landing.SALES)
    result.rejected.write.mode("overwrite").parquet(f"{reports}/rejected_files")
    keyless = F.col("month").isNull() | F.col("region").isNull()
    result.rows.where(keyless).write.mode("overwrite").parquet(f"{reports}/rows_without_key")
    return sales.merge(result.rows)


def sales_restatement_merge(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The sales table after all landed sales files: each month and region that files state has one row, their latest."""
    path = path or fresh_folder(spark, "sales")
    sales = SalesTable.open(spark, f"{path}/sales") or SalesTable.create(spark, f"{path}/sales", tables.monthly_sales(spark, folder))
    merge_files(sales, tables.landing_lines(spark, folder), f"{path}/reports")
    return sales.read()


def outlook_of(state: Planning, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Every region's history against its plan, then the stored model's forecast against the saved targets."""
    history = ops.actual_vs_target(state.revenue(), ops.target_plan(state.sales.read()))
    upcoming = tg.next_targets(state.targets.read(), h)
    return outlook.region_outlook(history, fc.forecast_predict(state.model(), h), upcoming)


def incremental_refresh(spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, path: str | None = None) -> DataFrame:
    """Merge landed sales files and report every region: new figures show at once,
    saved targets stay as they are, and nothing is fitted."""
    state = planning(spark, folder, path)
    state.merge_files(tables.landing_lines(spark, folder))
    return outlook_of(state, h)


def incremental_refit(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge landed sales files, then fit only regions whose revenue history changed since
    their model was made.  Returns each stored model's summary and whether it was ``refitted``."""
    state = planning(spark, folder, path)
    state.merge_files(tables.landing_lines(spark, folder))
    observations = fc.observations(state.revenue())
    marks = stored(fc.history_marks(observations), "history-marks")
    models.replace_model(fc.refit_changed(state.model(), observations, marks), state.root, MODEL)
    return state.model().select(*fc.MODEL_SUMMARY, "refitted")


def landed_outlook(
    spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, path: str | None = None, stores: str = "plancast_landed_stores"
) -> DataFrame:
    """Set up everything from landed files alone, then report all regions from it.

    Tables are created from the schemas that the files show and filled with the
    accepted files; targets are seeded and the model is fitted from the sales.
    The report comes from a new session, which reads the stored objects only.
    """
    root = path or fresh_folder(spark, "planning")
    files.create_table_from_schema(spark, folder, "stores", stores)
    files.load_store_files(spark, folder, stores)
    empty = spark.createDataFrame([], files.inferred_schema(spark, folder, "sales"))
    sales = SalesTable.create(spark, f"{root}/sales", empty)
    merge_files(sales, tables.landing_lines(spark, folder), f"{root}/reports")
    Planning.create(spark, root, sales, tg.seed_rows(sales.read())).revenue()
    return reported(spark.newSession(), root, h)


def reported(spark: SparkSession, root: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """The all-region report from the state at ``root``, without its files and without a fit."""
    state = Planning.open(spark, root)
    return revenue_outlook_of(state.sales.read(), h, state.model())
