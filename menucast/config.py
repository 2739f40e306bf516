"""Settings shared by the feature, training and forecast jobs.

Defaults are the service's production settings: the lag and rolling windows
that define a training row, the holdout rule, the encoder threshold and the
boosted-tree hyperparameters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ForecastConfig:
    """Feature and forecast settings."""

    # y offsets, counted in observed weekly rows of the same dish
    lags: tuple[int, ...] = (1, 2, 3, 4, 8, 12, 26, 52)
    # sizes of the rolling mean / sample standard deviation frames over previous rows
    roll_windows: tuple[int, ...] = (4, 8, 12)
    # rows (current included) averaged into avg_price_last4
    price_window: int = 4
    # holdout: share of distinct weeks, and the minimum number of test weeks
    test_ratio: float = 0.2
    min_test_weeks: int = 8
    # text columns with at most this many levels are one-hot encoded, others ordinal
    max_ohe_cards: int = 10
    # forecast horizon: default and allowed maximum
    default_horizon: int = 4
    max_horizon: int = 52
    # constant confidence attached to every forecast
    confidence: str = "0.80"
    # epsilon in the MAPE denominator
    mape_eps: float = 1e-8

    @property
    def history_rows(self) -> int:
        """Rows of history one training row needs (the longest lag)."""
        return max(max(self.lags), max(self.roll_windows))

    @property
    def tail_rows(self) -> int:
        """Demand values a forecast state must carry to build every lag and rolling feature."""
        return self.history_rows


@dataclass(frozen=True)
class TrainConfig:
    """Boosted-tree settings of the global demand regressor.

    The defaults are the production model: 1600 trees of depth 10, learning
    rate 0.03, row and feature sampling 0.9, seed 42. ``quick()`` gives a small
    model with the same inputs for validation runs.
    """

    n_trees: int = 1600
    max_depth: int = 10
    learning_rate: float = 0.03
    min_child_weight: int = 1
    subsample: float = 0.9
    colsample: float = 0.9
    max_bins: int = 256
    seed: int = 42
    checkpoint_interval: int = 10
    model_name: str = "global_demand_gbt"
    model_type: str = "global"

    @classmethod
    def quick(cls) -> "TrainConfig":
        """20 trees of depth 5; with so few iterations the tree lineage stays short, so no checkpoints."""
        return cls(n_trees=20, max_depth=5, checkpoint_interval=-1)

    def with_(self, **kw) -> "TrainConfig":
        return replace(self, **kw)

    def params(self) -> dict:
        """The eight hyperparameters recorded with every trained model."""
        return {
            "n_estimators": self.n_trees,
            "max_depth": self.max_depth,
            "learning_rate": self.learning_rate,
            "min_child_weight": self.min_child_weight,
            "subsample": self.subsample,
            "colsample_bytree": self.colsample,
            "max_bins": self.max_bins,
            "random_state": self.seed,
        }

    @classmethod
    def for_session(cls, spark) -> "TrainConfig":
        """Settings for job entry points.

        Production settings, unless ``spark.menucast.train.profile`` is ``quick``;
        ``spark.menucast.train.trees`` and ``spark.menucast.train.depth`` override
        single values.
        """
        profile = spark.conf.get("spark.menucast.train.profile", "full")
        cfg = cls.quick() if profile == "quick" else cls()
        trees = spark.conf.get("spark.menucast.train.trees", None)
        depth = spark.conf.get("spark.menucast.train.depth", None)
        if trees:
            cfg = cfg.with_(n_trees=int(trees))
        if depth:
            cfg = cfg.with_(max_depth=int(depth))
        return cfg
