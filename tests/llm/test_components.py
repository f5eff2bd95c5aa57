import random
from itertools import pairwise

from shadowsift.llm.components import connected_components
from shadowsift.session import session_settings
from shadowsift.sources.local import create_local_df
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal


def test_handles_chains_hubs_self_loops_and_duplicate_edges_across_partitions(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((-1, -node) for node in range(1, 80)),
    ]
    edges += (
        [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
        + edges[:10]
        + [(999, 999)]
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task=150
        )
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
