"""Alarms for dishes whose weekly demand has moved to a new level, raised while tickets stream in.

Each micro-batch adds its tickets to a stored weekly table. A week is final once
tickets recorded more than ``LATE_AFTER_DAYS`` after its last day arrive; later
ones no longer count. Final weeks run through a two-sided running sum for each
dish, whose state is stored with the alarms in one commit. A batch that is
replayed after a stop finds its commit and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import mean, stdev

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from menucast.functions.columns import utc_date
from menucast.operators import sales as sales_ops
from menucast.sources.tables import SalesTables
from menucast.sources.weekly_table import WeeklyDemandTable
from menucast.streaming.jobs import LATE_AFTER_DAYS, ticket_stream

BASELINE_WEEKS = 12
#: Steps of this many standard deviations are usual and don't add up.
SLACK = 0.5
LIMIT = 5.0
ROUNDING = 1e-6

ALARM_SCHEMA = "dish_id string, week_start date, direction string, y double, baseline double, score double"
STATE_SCHEMA = "dish_id string, first array<double>, up double, down double"
#: One row for each alarm, and one without a week for each dish's state.
STEP_SCHEMA = f"{ALARM_SCHEMA}, {STATE_SCHEMA.split(', ', 1)[1]}"
COMMIT_SCHEMA = "number long, source string, batch long, closed date, folder string"


@dataclass
class ShiftDetector:
    """Running sums of how far a dish's weeks lie above and below its baseline, the first weeks since the last alarm."""

    first: list[float] = field(default_factory=list)
    up: float = 0.0
    down: float = 0.0
    #: Mean and deviation of ``first``, once it is complete.
    level: tuple[float, float] | None = None

    def add(self, y: float) -> tuple[str, float, float] | None:
        """Take the next week; returns direction, baseline and score if it raises an alarm, and starts afresh."""
        if len(self.first) < BASELINE_WEEKS:
            self.first.append(y)
            return None
        if self.level is None:
            self.level = mean(self.first), max(stdev(self.first), 1.0)
        baseline, deviation = self.level
        z = (y - baseline) / deviation
        self.up, self.down = max(0.0, self.up + z - SLACK), max(0.0, self.down - z - SLACK)
        if max(self.up, self.down) <= LIMIT + ROUNDING:
            return None
        found = ("up", baseline, self.up) if self.up > LIMIT + ROUNDING else ("down", baseline, self.down)
        self.first, self.up, self.down, self.level = [], 0.0, 0.0, None
        return found


def _step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each dish's state and new weeks, in one row, become alarms and a new state."""
    for dishes in batches:
        out = []
        for r in dishes.itertuples():
            detector = ShiftDetector() if r.first is None else ShiftDetector(list(r.first), r.up, r.down)
            for week in r.weeks:
                if alarm := detector.add(week["y"]):
                    direction, baseline, score = alarm
                    out.append((r.dish_id, week["week_start"], direction, week["y"], baseline, score, None, None, None))
            out.append((r.dish_id, None, None, None, None, None, detector.first, detector.up, detector.down))
        yield pd.DataFrame(out, columns=["dish_id", "week_start", "direction", "y", "baseline", "score", "first", "up", "down"])


class DemandShiftAlarms:
    """Alarms and dish states under ``root``, beside the weekly table they follow from. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.weekly = WeeklyDemandTable(spark, f"{self.root}/demand")

    def _commits(self) -> list:
        """One record for each run of final weeks, in order."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").orderBy("number").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def read(self) -> DataFrame:
        """All alarms so far."""
        folders = [f"{self.root}/steps/{c.folder}" for c in self._commits()]
        steps = self.spark.read.schema(STEP_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], STEP_SCHEMA)
        return steps.where("week_start is not null").select("dish_id", "week_start", "direction", "y", "baseline", "score")

    def apply(self, tickets: DataFrame, items: DataFrame, dishes: DataFrame, source: str, batch: int) -> None:
        """Count a batch of tickets, and judge the weeks that it shows to be final."""
        on_time = F.datediff(utc_date("recorded_at"), "sale_date") <= LATE_AFTER_DAYS
        self.weekly.apply(sales_ops.weekly_demand(items, tickets.where(on_time), dishes), batch, source=source)
        newest = tickets.agg(F.date_sub(F.max(utc_date("recorded_at")), 7 + LATE_AFTER_DAYS).alias("day")).first().day
        if newest is not None:
            self._judge(newest, source, batch)

    def finish(self) -> None:
        """Judge all weeks that are left, once no more tickets will come."""
        last = self.weekly.read().agg(F.max("week_start")).first()[0]
        if last is not None:
            self._judge(last, "finish", 0)

    def _judge(self, until, source: str, batch: int) -> None:
        """Run the weeks that start by ``until`` and were not final before through each dish's detector."""
        commits = self._commits()
        closed = max((c.closed for c in commits), default=None)
        if any((c.source, c.batch) == (source, batch) for c in commits) or closed is not None and until <= closed:
            return
        weeks = self.weekly.read().where(F.col("week_start") <= F.lit(until)).select("dish_id", "week_start", "y")
        if closed is not None:
            weeks = weeks.where(F.col("week_start") > F.lit(closed))
        if commits:
            # each step passes the states of all dishes on
            states = self.spark.read.schema(STEP_SCHEMA).parquet(f"{self.root}/steps/{commits[-1].folder}").where("week_start is null")
            weeks = weeks.unionByName(states.select("dish_id", "first", "up", "down"), allowMissingColumns=True)
        else:
            weeks = weeks.selectExpr("*", "cast(null as array<double>) first", "cast(null as double) up", "cast(null as double) down")
        folder = uuid.uuid4().hex
        # a dish has one row for each calendar week at most
        new = F.array_sort(F.collect_list(F.when(F.col("week_start").isNotNull(), F.struct("week_start", "y")))).alias("weeks")
        state = [F.max(c).alias(c) for c in ("first", "up", "down")]
        weeks.groupBy("dish_id").agg(new, *state).mapInPandas(_step, STEP_SCHEMA).write.parquet(f"{self.root}/steps/{folder}")
        record = self.spark.createDataFrame([(len(commits) + 1, source, batch, until, folder)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def start_demand_shift_alarms(spark: SparkSession, source_dir: str, base_dir: str, root: str, checkpoint_dir: str,
                              files_per_batch: int | None = None, lines: DataFrame | None = None) -> StreamingQuery:
    """Watch the tickets that arrive in ``source_dir``, in the order of their recording; alarms are in ``DemandShiftAlarms(root)``."""
    tables, alarms = SalesTables(spark, base_dir), DemandShiftAlarms(spark, root)

    def watch(batch: DataFrame, batch_id: int) -> None:
        alarms.apply(batch, tables.items if lines is None else lines, tables.dishes, checkpoint_dir, int(batch_id))

    return (ticket_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(watch)
            .option("checkpointLocation", checkpoint_dir).start())
