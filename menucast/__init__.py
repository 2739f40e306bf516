"""menucast: weekly demand analytics and forecasting for restaurant sales on Spark.

The library turns raw sale lines into one weekly demand series per dish, derives
calendar, price, seasonal, lag and rolling features, trains one global
gradient-boosted regressor on a temporal holdout, forecasts every active dish
several weeks ahead, and keeps models, training runs and forecasts in tables.

Every operator is a function from DataFrames to a DataFrame; jobs in
``menucast.plans`` chain them and own the writes.
"""

from menucast.config import ForecastConfig, TrainConfig

__all__ = ["ForecastConfig", "TrainConfig"]
