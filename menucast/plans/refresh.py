"""Incremental weekly refresh: merge newly recorded (and late) tickets into a stored weekly table.

Tickets are taken in batches of half-open ``recorded_at`` intervals. A run starts
at the boundary that the last committed batch recorded and ends at the newest
ticket, so tickets that arrive later are always ahead of the next run. The sale
lines are joined once per run, however many batches it applies.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.operators import sales as sales_ops
from menucast.session import cut_lineage, new_work_folder
from menucast.sources.line_store import SaleLineStore
from menucast.sources.tables import SalesTables
from menucast.sources.weekly_table import WeeklyDemandTable

SOURCE = "refresh"


def _micros(moment: datetime) -> int:
    return (moment.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def yearly_boundaries(tickets: DataFrame) -> list[datetime]:
    """UTC new-year boundaries covering the full ``recorded_at`` range (one aggregate row read back).

    One spare year on each side absorbs any session time-zone shift of the range.
    """
    r = tickets.agg(F.year(F.min("recorded_at")).alias("lo"), F.year(F.max("recorded_at")).alias("hi")).first()
    if r["lo"] is None:
        return []
    return [datetime(y, 1, 1, tzinfo=timezone.utc) for y in range(r["lo"] - 1, r["hi"] + 3)]


def refresh_weekly(spark: SparkSession, base_dir: str, table: WeeklyDemandTable,
                   boundaries: list[datetime], stop_after: int | None = None, lines: DataFrame | None = None) -> int:
    """Apply the tickets recorded since the last commit, in batches that end at ``boundaries``; returns their number.

    The first run starts at the first boundary. No batch reaches past the newest
    ticket. ``stop_after`` ends the run after that many batches (a planned stop);
    the next call goes on from there. ``lines`` are the sale lines, best from a
    ``SaleLineStore``, which spares moving them; without them the raw table is read.
    """
    t = SalesTables(spark, base_dir)
    recorded = F.unix_micros("recorded_at")
    newest = t.tickets.agg(F.max(recorded)).first()[0]
    if newest is None or not boundaries:
        return 0
    edges = sorted({min(_micros(b), newest + 1) for b in boundaries})
    low = table.last_boundary(SOURCE)
    low = edges[0] if low is None else low
    ends = [e for e in edges if e > low][:stop_after]
    if not ends:
        return 0
    batch = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= recorded))
    tickets = t.tickets.where((recorded >= low) & (recorded < ends[-1])).withColumn("batch", batch)
    delta = cut_lineage(sales_ops.weekly_demand(t.items if lines is None else lines, tickets, t.dishes, by=("batch",)), "refresh")
    for i, end in enumerate(ends):
        table.apply(delta.where(F.col("batch") == i).drop("batch"), end, end, SOURCE)
    return len(ends)


def incremental_weekly_refresh(spark: SparkSession, base_dir: str, table_root: str | None = None,
                               boundaries: list[datetime] | None = None) -> DataFrame:
    """Bring the stored weekly table under ``table_root`` up to date and return it.

    Without explicit boundaries, tickets are taken one recorded year at a time.
    """
    table = WeeklyDemandTable(spark, table_root or new_work_folder(spark, "weekly-table"))
    if boundaries is None:
        boundaries = yearly_boundaries(SalesTables(spark, base_dir).tickets)
    refresh_weekly(spark, base_dir, table, boundaries)
    return table.read()


def stored_line_refresh(spark: SparkSession, base_dir: str, store_path: str | None = None, table_root: str | None = None) -> DataFrame:
    """Weekly demand kept current from sale lines that are stored for joining; returns the weekly table.

    The lines are stored once, bucketed by ticket. Each refresh then moves only
    its new tickets to the buckets they belong to.
    """
    path = store_path or new_work_folder(spark, "sale-lines")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = SaleLineStore(spark, f"sale_lines_{uuid.uuid4().hex}", path, buckets=max(64, partitions))
    tables = SalesTables(spark, base_dir)
    store.append(tables.items, "raw")
    table = WeeklyDemandTable(spark, table_root or new_work_folder(spark, "weekly-table"))
    refresh_weekly(spark, base_dir, table, yearly_boundaries(tables.tickets), lines=store.read())
    return table.read()
