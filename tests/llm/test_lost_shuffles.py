"""Losing an executor loses its shuffle output. Recomputed partitions must be consistent with the rest."""

import random

import pytest

from recallyard.llm.line_dedup import drop_repeated_lines
from recallyard.llm.substring_dedup import drop_repeated_substrings
from tests.llm.corpora import (
    LARGE_SCALE_SIZING,
    make_documents_df,
    numbered,
    sort_rows,
    prose,
)


def get_shuffle_ids(tracker):
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


def drop_alternate_map_outputs(tracker, shuffle_id, start_index):
    """Unregister every other map output of a shuffle and return the number removed."""
    statuses = list(
        enumerate(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
    )[start_index::2]
    registered = [
        (map_index, status) for map_index, status in statuses if status is not None
    ]
    for map_index, status in registered:
        tracker.unregisterMapOutput(shuffle_id, map_index, status.location())
    return len(registered)


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_substrings])
def test_results_are_unchanged_after_partial_shuffle_recomputation(spark, operator):
    rng = random.Random(16)
    common_lines = [prose(rng, 15) for _ in range(5)]
    texts = [
        f"{prose(rng, 40)}\n{rng.choice(common_lines)}\n{prose(rng, 40)}"
        for _ in range(150)
    ]
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    result_df = operator(
        make_documents_df(spark, numbered(texts)), sizing=LARGE_SCALE_SIZING
    )

    existing_ids = get_shuffle_ids(tracker)
    expected = sort_rows(result_df.collect())
    new_ids = sorted(get_shuffle_ids(tracker) - existing_ids)
    assert (
        sum(
            drop_alternate_map_outputs(tracker, shuffle_id, shuffle_id % 2)
            for shuffle_id in new_ids
        )
        >= len(new_ids)
        > 2
    )
    assert sort_rows(result_df.collect()) == expected
