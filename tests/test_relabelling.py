"""Named clips, timeline errors and annotation files, with values worked out by hand."""

from __future__ import annotations

import pytest
from whospoke.operators import timeline_errors
from whospoke.plans import scores

SEGMENTS = "recording_id bigint, model_name string, start_ms bigint, end_ms bigint, label string"


@pytest.mark.parametrize("bucket_ms", (70, 600_000))
def test_error_rates_by_hand(spark, bucket_ms):
    truth = [(1, 100, 200, "a"), (1, 150, 250, "a"), (1, 200, 300, "b"), (1, 400, 500, "c"), (2, 0, 10, "a"), (3, 5, 5, "a")]
    guess = [(1, "m", 0, 150, "a"), (1, "m", 150, 200, "b"), (1, "m", 200, 350, "b"), (1, "m", 450, 900, "c"), (1, "m", 460, 470, "c"), (2, "m", 0, 10, None), (3, "m", 0, 9, "a"), (4, "m", 0, 9, "a")]
    found = timeline_errors.error_rates(spark.createDataFrame(guess, SEGMENTS), spark.createDataFrame(truth, "recording_id bigint, start_ms bigint, end_ms bigint, label string"), bucket_ms)
    # 100-150 right, 150-200 confused, 200-250 b right and a missed, 250-300 right, 300-350 added, 400-450 missed, 450-500 right
    assert {tuple(r) for r in found.collect()} == {(1, "m", 350, 200, 100, 50, 50, 200 / 350), (2, "m", 10, 0, 10, 0, 0, 1.0)}
