"""Check graph queries against in-memory reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pytest

from ledgerspark.operators import graph
from ledgerspark.plans.payment_graph import build_payment_edges
from ledgerspark.queries.postings import account_flow_rank
from ledgerspark.schema import Field, Table, fields
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.data_folder import read_table
from ledgerspark.tables import POSTINGS
from tests.support import assert_rows_equal, create_dataframe, max_partition_size

EDGES = Table(
    "test", "edges", (*fields("bigint", "source", "target"), Field("day", "date"))
)
START = date(2018, 1, 1)


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_degree = Counter(edge[0] for edge in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, *_ in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


@pytest.fixture
def saves():
    with patch.object(
        ScratchDir, "save", autospec=True, side_effect=ScratchDir.save
    ) as spy:
        yield spy


@pytest.mark.parametrize(
    ("links", "steps"),
    [
        pytest.param([(1, 2), (2, 1), (3, 1), (3, 3)], 20, id="no dead end"),
        pytest.param(
            [(1, 2), (1, 2), (1, 3), (4, 1), (4, 4), (4, 0)], 11, id="several dead ends"
        ),
        pytest.param([(1, 2), (1, 3)], 0, id="no steps"),
        pytest.param(
            [(0, node) for node in range(300)] + [(node, 0) for node in range(99)],
            3,
            id="hub",
        ),
        pytest.param([], 20, id="no edges"),
    ],
)
@pytest.mark.usefixtures("small_hot_keys")
def test_page_rank_matches_reference(spark, links, steps):
    scores = dict(
        graph.page_rank(
            create_dataframe(spark, EDGES, links), steps, damping=0.85
        ).collect()
    )
    assert scores == pytest.approx(reference_page_rank(links, steps), rel=1e-12)


def test_account_flow_rank_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edges = build_payment_edges(read_table(spark, data_dir, POSTINGS)).collect()
    assert dict(account_flow_rank(spark, data_dir).collect()) == pytest.approx(
        reference_page_rank(edges, 20), rel=1e-10
    )


@pytest.mark.usefixtures("small_hot_keys")
def test_connected_components_converges_quickly_on_long_chain(spark, saves):
    chain = [(node, node + 1) for node in range(2000)]
    components_df = graph.connected_components(
        create_dataframe(spark, EDGES, [*chain, (-5, -7), (-7, -5), (-9, -9)])
    )
    assert_rows_equal(
        components_df,
        [*((node, 0, 2001) for node in range(2001)), (-5, -7, 2), (-7, -7, 2)],
    )
    assert saves.call_count < 40


@pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")
def test_salted_joins_spread_star_graph_hub_across_partitions(spark):
    salted_join = graph.salted_join
    max_partition_sizes = []

    def join_and_record_partition_size(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        max_partition_sizes.append(max_partition_size(joined_df))
        return joined_df

    star_df = spark.range(-1_000, 1_000, 1, 8).selectExpr(
        "least(id, 0) as source", "greatest(id, 0) as target"
    )
    with patch.object(graph, "salted_join", join_and_record_partition_size):
        assert_rows_equal(
            graph.connected_components(star_df).drop("node").distinct(),
            [(-1_000, 2_000)],
        )
        assert graph.page_rank(star_df, steps=1, damping=0.85).count() == 2_000
    assert len(max_partition_sizes) >= 6 and max(max_partition_sizes) < 1_000


def test_earliest_arrivals_follow_edges_in_chronological_order(spark):
    edges = [
        (0, 1, 5),
        (1, 2, 4),
        (1, 3, 5),
        (3, 4, 9),
        (0, 5, 1),
        (5, 6, 2),
        (6, 7, 2),
        (7, 4, 3),
        (4, 0, 9),
    ]
    edges_df = create_dataframe(
        spark,
        EDGES,
        [(source, target, START + timedelta(day)) for source, target, day in edges],
    )
    arrivals_df = graph.find_earliest_arrivals(edges_df, spark.range(1))
    assert {node: (day - START).days for node, day in arrivals_df.collect()} == {
        1: 5,
        3: 5,
        4: 3,
        5: 1,
        6: 2,
        7: 2,
    }


def test_earliest_arrivals_converge_quickly_on_long_path(spark, saves):
    rng = Random(7)
    edges = [(node, node + 1, START + timedelta(node // 10)) for node in range(600)]
    edges += [
        (node, rng.randint(1, node), START + timedelta(rng.randint(0, 70)))
        for node in range(1, 600, 3)
    ]
    edges += [(600, 601, START), (601, 602, date.max)]
    expected = {0: date.min}
    for source, target, day in sorted(edges):
        if expected.get(source, date.max) <= day < expected.get(target, date.max):
            expected[target] = day
    del expected[0]
    assert (
        dict(
            graph.find_earliest_arrivals(
                create_dataframe(spark, EDGES, edges), spark.range(1)
            ).collect()
        )
        == expected
    )
    assert saves.call_count < 100
