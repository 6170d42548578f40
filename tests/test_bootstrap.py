import numpy as np

from quadrangle.operators.bootstrap import bootstrap_mean_intervals
from tests.support.compare import assert_same_rows, to_dicts
from tests.support.numeric import is_plausible_confidence_interval


def test_confidence_intervals_for_small_skewed_and_large_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "lone": [7],
        "pair": [0, 9000],
        "constant": [5] * 2500,
        "one outlier": [10**9, *rng.integers(5000, 5100, 3500)],
        "lopsided": rng.exponential(30, 6000).astype(int),
        "just one part": range(1000),
        "many parts": [10**7, *range(2500)],
        "mostly zero": [0] * 40 + [8000],
    }
    pairs = [(name, int(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(pairs)], "id long, g string, v int"
    )
    intervals = to_dicts(bootstrap_mean_intervals(df, ["g"], "v"))
    assert {interval["g"]: interval["observations"] for interval in intervals} == {
        name: len(values) for name, values in groups.items()
    }
    for interval in intervals:
        bounds = interval["band_low"], interval["band_high"]
        if interval["g"] == "lone":
            assert bounds == (None, None)
        else:
            assert is_plausible_confidence_interval(
                groups[interval["g"]], *bounds
            ), interval
    assert_same_rows(bootstrap_mean_intervals(df.repartition(7), ["g"], "v"), intervals)


def test_weights_act_as_frequencies_and_identical_groups_are_resampled_independently(
    spark,
):
    values = np.arange(30) ** 2 / 7
    weights = np.arange(30) % 4 + 1
    rows = [(g, float(v), int(w)) for g in range(5) for v, w in zip(values, weights)]
    df = spark.createDataFrame(rows, "g int, v double, w int")
    intervals = to_dicts(bootstrap_mean_intervals(df, ["g"], "v", weight="w"))
    assert len({interval["band_low"] for interval in intervals}) == 5
    for interval in intervals:
        assert interval["observations"] == weights.sum()
        assert is_plausible_confidence_interval(
            values.repeat(weights), interval["band_low"], interval["band_high"]
        )
