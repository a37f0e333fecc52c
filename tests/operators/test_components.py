import random

from tests import brute_force
from tests.support import make_df, collect_rows
from tillworks.operators.components import connected_components, with_components


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(150)]
    edges = path_edges + star_edges + random_edges + [(b, a) for a, b in star_edges[:9]]
    edges_df = make_df(
        spark, "one long, other long", edges + [(5000, 5000), (None, 5001)]
    )

    actual = collect_rows(connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert brute_force.partition(actual) == brute_force.brute_force_components(
        nodes, edges
    )


def test_isolated_nodes_form_singleton_components(spark):
    nodes_df = make_df(spark, "name string", [("a",), ("b",)])
    labelled = with_components(
        nodes_df, "name", make_df(spark, "a string, b string", [])
    )
    assert sorted(collect_rows(labelled)) == [("a", "a"), ("b", "b")]
