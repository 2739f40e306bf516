import random

import pytest

from menucast.config import ForecastConfig
from menucast.operators import encoding as enc
from menucast.plans.features import WeeklyData


def _encode(spark, train_values, apply_values, max_ohe):
    cfg = ForecastConfig(max_ohe_cards=max_ohe)
    train = spark.createDataFrame([(v,) for v in train_values], "c string")
    prof = enc.profile(train, columns=["c"], cfg=cfg)
    spec = enc.EncoderSpec(enc.vocabulary(train, prof, columns=["c"]), columns=["c"])
    test = spark.createDataFrame([(i, v) for i, v in enumerate(apply_values)], "i int, c string")
    cols = spec.feature_columns()
    return [tuple(r[c] for c in cols) for r in spec.transform(test).orderBy("i").collect()]


def test_one_hot_with_unseen_all_zero(spark):
    got = _encode(spark, ["b", "a", "a", "c"], ["a", "c", "z"], max_ohe=10)
    assert got == [(1.0, 0.0, 0.0), (0.0, 0.0, 1.0), (0.0, 0.0, 0.0)]


def test_ordinal_with_unseen_minus_one(spark):
    got = _encode(spark, ["b", "a", "a", "c"], ["a", "c", "z"], max_ohe=2)
    assert got == [(0.0,), (2.0,), (-1.0,)]


def test_profile_counts_null_as_level(spark):
    train = spark.createDataFrame([("a",), (None,), ("A",), ("a ",)], "c string")
    r = enc.profile(train, columns=["c"], cfg=ForecastConfig(max_ohe_cards=3)).first()
    assert (r.levels, r.encoding) == (4, "ordinal")


def test_sorted_positions_follow_code_points(spark):
    rng = random.Random(7)
    # made-up labels mixing ASCII, accents, CJK and characters outside the basic plane
    alphabet = ["a", "B", "z", " ", "é", "Ω", "中", "ﬀ", "😀", "𝔘", "0", "~"]
    values = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(400)})
    df = spark.createDataFrame([(v,) for v in values], "level string").repartition(7)
    got = {r.level: r.code for r in enc.sorted_positions(df).collect()}
    assert len(got) == len(values)
    expected = {v: i for i, v in enumerate(sorted(values, key=lambda s: [ord(ch) for ch in s]))}
    assert got == expected
