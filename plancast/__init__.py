"""plancast: revenue planning and forecasting on Spark.

Loads monthly sales and store shares, derives net revenue, forecasts every
region with prediction intervals, lines up actuals, targets and forecasts on
one timeline, allocates revenue to stores for a map, and keeps an editable
table of future targets that planners revise.  Every job is a DataFrame plan;
nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
