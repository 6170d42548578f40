import random

import pytest

from quadrangle.operators.claims import resolve_claims_in_order
from tests.support.compare import to_sorted_tuples

SCHEMA = "key bigint, other bigint, name string, code int"


@pytest.mark.parametrize("replay_size", [150, 10_000])
def test_claim_resolution_matches_sequential_greedy_matching(spark, replay_size):
    rng = random.Random(0)
    chain = [(1000 + (i + 1) // 2, 1000 + i // 2) for i in range(200)]
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(300)] + chain
    claimed_left = set()
    claimed_right = set()
    expected = []
    for position, (left, right) in enumerate(pairs):
        if left not in claimed_left and right not in claimed_right:
            claimed_left.add(left)
            claimed_right.add(right)
            expected.append((left, right, position))
    rows = [(*pair, position) for position, pair in enumerate(pairs)]
    claims_df = spark.createDataFrame(rows, "a bigint, b bigint, n bigint")
    assert to_sorted_tuples(
        resolve_claims_in_order(claims_df, ("a", "b"), "n", replay_size)
    ) == sorted(expected)
