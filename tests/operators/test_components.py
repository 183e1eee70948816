"""Tests for connected components on worst-case graph topologies: long chains and large stars."""

from collections import defaultdict
from unittest.mock import patch

from panelmill.operators import components
from panelmill.operators.components import connected_components
from tests.support import make_df


def test_chain_star_and_cycle_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    ignored_edges = [(3000, 3000), (3001, None)]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "x int, y int", chain + star + cycle + ignored_edges)
    ).collect():
        nodes_by_component[component].append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(41)),
        list(range(1000, 1200)),
        [2000, 2001, 2002],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_star_with_smallest_node_as_hub_converges_in_one_iteration(spark):
    edges_df = spark.range(1, 50_000).selectExpr("0L AS hub", "id")
    with patch.object(
        components, "materialize", wraps=components.materialize
    ) as spy_materialize:
        assert connected_components(edges_df).groupBy(
            "component"
        ).count().collect() == [(0, 50_000)]
    assert spy_materialize.call_count == 1


def test_plan_size_estimate_stays_bounded_on_long_chain(spark):
    components_df = connected_components(spark.range(30_000).selectExpr("id", "id + 1"))
    assert (
        len(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 1000
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [30_001]
