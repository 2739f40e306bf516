"""Registry rows that are easily taken for something else."""

import pytest
from pyspark.sql import functions as F

from menucast.functions.columns import is_uuid_text
from menucast.operators import registry as reg
from menucast.plans import registry
from menucast.sources.schemas import TABLES


def test_manifests_are_read_strictly_and_their_metrics_leniently(spark):
    bodies = {
        "number": '{"model": 5}', "object": '{"model": {"a": 1}}', "rest": '{"model": "x"} junk', "two": '{"model": "x"}, {}', "cut": '{"model": "x"',
        "text metric": '{"model": "x", "training_info": {"nested_cv_best_outer": {"MAE_pos": "bad"}, "full_history_metrics": {"MAE": 2}}}',
        "text info": '{"model": "x", "training_info": "none"}',
        "nan": '{"model": "x", "note": "NaN, \\"NaN", "training_info": {"nested_cv_best_outer": {"MAE_pos": NaN, "R2_pos": 0}, "full_history_metrics": {"MAE": 3}}}',
        "long": '{"note": "' + "n" * 200_000 + '", "model": "x"}',
    }
    rows = spark.createDataFrame([(k, b) for k, b in bodies.items()], "manifest_id string, body string").withColumn("received_at", F.current_timestamp())
    found = {r.manifest_id: r for r in reg.parse_manifests(rows).collect()}
    assert {k for k, r in found.items() if r.imported} == {"text metric", "text info", "nan", "long"}
    assert (found["text metric"].mae, found["nan"].mae, found["nan"].r2) == (2, 3, 0)


def test_uuid_with_a_line_break_is_no_uuid(spark):
    plain = "12345678-1234-1234-1234-123456789abc"
    rows = spark.createDataFrame([(plain,), (plain + "\n",)], "t string")
    assert [r[0] for r in rows.select(is_uuid_text("t")).collect()] == [True, False]


def test_version_is_utc_through_a_clock_change(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(reg.version_text(F.timestamp_seconds(F.lit(1710037800)))).first()
        assert row[0] == "v20240310_023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
