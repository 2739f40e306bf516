"""The global demand regressor: encoder, feature assembly and boosted trees, saved as one folder.

A saved model is a folder with ``pipeline/`` (a Spark ML ``PipelineModel`` of a
``VectorAssembler`` and a ``GBTRegressionModel``) and ``vocabulary/`` (the
fitted text-level codes as Parquet). ``dish_id_te`` is an input column computed
outside the model: from the training split when fitting, from history when
forecasting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from menucast.config import ForecastConfig, TrainConfig
from menucast.operators import encoding as enc
from menucast.operators.features import CALENDAR_COLUMNS, lag_columns, roll_columns
from menucast.session import cut_lineage

NUMERIC_COLUMNS = (
    ["price", "avg_price_last4", "seasonal_factor_weekly"]
    + CALENDAR_COLUMNS
    + lag_columns()
    + roll_columns()
    + ["dish_id_te"]
)


class DemandModel:
    def __init__(self, pipeline: PipelineModel, spec: enc.EncoderSpec):
        self.pipeline = pipeline
        self.spec = spec

    @property
    def input_columns(self) -> list[str]:
        return list(self.pipeline.stages[0].getInputCols())

    @classmethod
    def fit(cls, train: DataFrame, cfg: TrainConfig = TrainConfig(),
            fcfg: ForecastConfig = ForecastConfig()) -> "DemandModel":
        """Fit the encoder on the training split, then the boosted trees on the encoded rows."""
        prof = enc.profile(train, cfg=fcfg)
        vocab = enc.vocabulary(train, prof)
        spec = enc.EncoderSpec(cut_lineage(vocab, "vocabulary"))
        encoded = spec.transform(train)
        assembler = VectorAssembler(
            inputCols=NUMERIC_COLUMNS + spec.feature_columns(), outputCol="features", handleInvalid="keep"
        )
        gbt = GBTRegressor(
            featuresCol="features",
            labelCol="y",
            predictionCol="prediction",
            lossType="squared",
            maxIter=cfg.n_trees,
            maxDepth=cfg.max_depth,
            stepSize=cfg.learning_rate,
            minInstancesPerNode=cfg.min_child_weight,
            subsamplingRate=cfg.subsample,
            featureSubsetStrategy=str(cfg.colsample),
            maxBins=cfg.max_bins,
            seed=cfg.seed,
            checkpointInterval=cfg.checkpoint_interval,
            cacheNodeIds=cfg.checkpoint_interval > 0,
        )
        pipeline = Pipeline(stages=[assembler, gbt]).fit(encoded)
        return cls(pipeline, spec)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (raw, unclamped score) to rows carrying the model's input columns."""
        return self.score_encoded(self.spec.transform(df))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score rows whose text columns are already encoded (see ``EncoderSpec.transform``)."""
        return self.pipeline.transform(encoded).drop("features")

    def save(self, path: str) -> str:
        self.pipeline.write().save(f"{path}/pipeline")
        self.spec.vocab.write.parquet(f"{path}/vocabulary")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        vocab = spark.read.parquet(f"{path}/vocabulary")
        return cls(pipeline, enc.EncoderSpec(vocab))
