"""Tests for connected components and the helpers that bound group sizes."""

import numpy as np
import pyarrow as pa

from foldmill.functions.frames import create_local_df
from foldmill.llm.batches import map_sorted_groups
from foldmill.llm.components import LINK_SCHEMA, component_roots, spanning_links
from foldmill.llm.tables import ScratchStore, group_members_into_blocks
from tests.llm.prose import find_connected_components


def test_spanning_links_point_to_smallest_reachable_node():
    src, dst = np.random.default_rng(0).integers(120, size=(2, 90))
    edges = set(zip(src, dst))
    expected = find_connected_components(
        120, lambda u, v: (u, v) in edges or (v, u) in edges
    )
    roots = dict(zip(*spanning_links(src, dst).to_pydict().values()))
    assert [roots.get(node, node) for node in range(120)] == expected


def test_resolves_path_and_star_graphs_across_batches(spark, small_batches):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (-5, -7),
        (-7, -5),
    ]
    roots = dict(
        component_roots(
            create_local_df(spark, edges, LINK_SCHEMA), ScratchStore(spark)
        ).collect()
    )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys(
        [999, *range(100, 150)], 100
    ) | {-5: -7, -7: -7}


def test_splits_skewed_bucket_into_bounded_blocks(spark):
    skewed_df = spark.range(1000).selectExpr(
        "IF(id < 900, 0, id) AS key", "id AS member"
    )
    blocks = [
        row.members
        for row in group_members_into_blocks(
            skewed_df, ["key"], ScratchStore(spark), 100, least=2
        ).collect()
    ]
    assert sorted(sum(blocks, [])) == list(range(900)) and max(map(len, blocks)) < 150


def test_sorted_groups_are_not_split_across_batches(spark, small_batches):
    def count_by_key(batch):
        yield pa.record_batch(
            list(np.unique(batch["key"].to_numpy(), return_counts=True)),
            ["key", "size"],
        )

    result_df = map_sorted_groups(
        spark.range(100).selectExpr("id % 5 AS key"),
        ["key"],
        count_by_key,
        "key long, size long",
    )
    assert sorted(result_df.collect()) == [(key, 20) for key in range(5)]
