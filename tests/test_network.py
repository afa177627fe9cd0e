import random

import pytest

from riverledger.operators import components, network, paths, salting
from riverledger.plans.catalog import QUERIES, read_reference_sql
from riverledger.plans.drainage import river_stream_orders, routing_block_plan
from tests import archives, brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


def make_river_chain(vpu, size, end=None):
    first_id = vpu * 100_000
    return [
        (first_id + n, vpu, n, first_id + n + 1 if n < size - 1 else end, 100.0, 0.1)
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def awkward():
    """Build edge-case networks: deep, wide and star trees, a long cycle with a longer tail, and paths ending on a stride boundary."""
    rng = random.Random(5)
    rivers = [
        *archives.random_river_network(rng, 1, 500, reach=3, outlets=0),
        *archives.random_river_network(rng, 2, 300, reach=300),
        *((300_000 + n, 3, n, 300_000 if n else None, 50.0, 0.1) for n in range(400)),
        *make_river_chain(4, 320, end=400_270),
        *make_river_chain(5, paths.STRIDE),
        *make_river_chain(6, paths.STRIDE**2 + 1),
        *make_river_chain(8, 1, end=800_000),
    ]
    river_ids = [river for river, *_ in rivers]
    return {
        "river_network": rivers,
        "grid_weights": [
            (river, vpu, 1, rng.choice((None, 1e-3, 5.0, 1e9)))
            for river, vpu, *_ in rivers[::2]
        ],
        "basin_rivers": [
            (rng.choice((1, 1, 1, 2, 3, 4)), rng.choice(river_ids)) for _ in range(900)
        ]
        + [(1, 300_000)],
    }


@pytest.mark.parametrize(
    "name",
    [
        "network_link_check",
        "river_outlets",
        "upstream_drainage_area",
        "nested_basin_rivers",
        "basin_contributing_area",
    ],
)
def test_edge_case_networks_match_reference_sql(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(network, "POSITION_BUCKET", 16)
    data_dir = archives.write(awkward, tmp_path)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("archive", ["sample_dir", "untidy_dir"])
def test_stream_orders(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    expected = brute_force.stream_orders(
        archives.read(data_dir, "river_network")["river_network"]
    )
    assert_same_rows(river_stream_orders(spark, data_dir), expected)


def test_small_region_uses_single_routing_block(spark, untidy_dir):
    expected_sql = f"""
        SELECT vpu, 0 AS wave, 0::BIGINT AS block, count(*) AS river_count, max(hop_count) + 1 AS longest_path,
            0::BIGINT AS handovers
        FROM ({read_reference_sql("river_outlets")}) GROUP BY vpu"""
    assert_same_rows(
        routing_block_plan(spark, untidy_dir), run_sql(expected_sql, untidy_dir)
    )


@pytest.mark.parametrize("name", ["network_link_check", "upstream_drainage_area"])
def test_salted_pointer_doubling_matches_reference_sql(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(paths, "SMALL_NODES", 0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    data_dir = archives.write(awkward, tmp_path)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("edges_per_task", [150, 10**6])
def test_connected_components_of_chains_stars_and_loops(
    table, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    nodes = random.Random(6).sample(range(-1000, 1000), 403)
    path = nodes[:200]
    star = nodes[200:400]
    pair = nodes[400:402]
    isolated = nodes[402]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        pair,
        pair,
        pair[::-1],
        (isolated, isolated),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        components.connected_components(table("node bigint, root bigint", edges)),
        expected,
    )
