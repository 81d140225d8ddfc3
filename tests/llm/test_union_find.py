import random

from meetmill.llm.frames import steps
from meetmill.llm.union_find import union
from tests.llm.corpora import components, table


def test_union_handles_chains_stars_and_incremental_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 99) for n in range(70, 99)),
        (100, 101),
        (100, 101),
    ]
    initial_edges = [tuple(sorted(edge)) for edge in edges]
    new_edges = [(98, 101), (70, 71)]
    with steps(spark) as materialize:
        forest = union(table(spark, initial_edges, "low long, high long"), materialize)
        actual = dict(
            union(
                table(spark, new_edges, "low long, high long"), materialize, forest
            ).collect()
        )
    expected = components(
        102, lambda left, right: (left, right) in initial_edges + new_edges
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}
