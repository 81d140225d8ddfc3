import random
from collections import defaultdict
from itertools import combinations

import pytest

from meetmill.llm.frames import steps
from meetmill.llm.prefix_filter import build_prefix_blocks
from tests.llm.corpora import assert_no_python, table


def collect_blocks(
    spark, sets: list[set[int]], threshold_percent: int
) -> dict[int, dict[int, bool]]:
    df = table(
        spark,
        [(node, list(elements)) for node, elements in enumerate(sets)],
        "node long, elements array<long>",
    )
    blocks_by_node = defaultdict(dict)
    with steps(spark) as materialize:

        def materialize_native(step_df):
            assert_no_python(step_df)
            return materialize(step_df)

        for block, node, is_anchor, _ in build_prefix_blocks(
            df, threshold_percent, materialize_native
        ).collect():
            blocks_by_node[node][block] = is_anchor
    return blocks_by_node


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_pairs_share_a_block_anchored_by_the_smaller_set(spark, percent):
    rng = random.Random(percent)
    sets = sorted(
        (set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(400)), key=len
    )
    blocks = collect_blocks(spark, sets, percent)
    for (small_id, small_set), (large_id, large_set) in combinations(
        enumerate(sets), 2
    ):
        if 100 * len(small_set & large_set) >= percent * len(small_set | large_set):
            assert any(
                is_anchor and block in blocks[large_id]
                for block, is_anchor in blocks[small_id].items()
            )


def test_shared_boilerplate_and_empty_sets_produce_no_blocks(spark):
    sets = [
        set(range(20)) | set(range(100 * node, 100 * node + 3)) for node in range(1, 50)
    ]
    assert collect_blocks(spark, [*sets, set(), set()], 80) == {}
