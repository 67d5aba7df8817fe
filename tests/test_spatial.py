"""Tests comparing spatial jobs with brute-force results for dense, duplicate, polar and antimeridian locations."""

import math
from datetime import datetime, timedelta
from itertools import combinations
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import collect_list, sort_array

from roadloom.operators import graph, proximity
from roadloom.operators.graph import (
    LINKS_PER_TASK,
    connected_components,
    shortest_routes,
)
from roadloom.operators.places import get_sensor_locations
from roadloom.operators.proximity import build_connectivity_links
from roadloom.spatial.corridors import (
    corridor_speeds,
    route_to_counting_sensor,
    sensor_corridors,
)
from roadloom.spatial.jam_clusters import jam_clusters
from roadloom.spatial.nearest import find_nearest_sensors
from tests.building import make_df, positions, make_reading, write_tables
from tests.comparing import collect_sorted_rows

QUARTER_HOUR = timedelta(minutes=15)


def generate_sensor_positions() -> dict[int, tuple[float, float]]:
    rng = Random(3)
    town = [
        (52.5 + rng.uniform(0, 0.04), 13.4 + rng.uniform(0, 0.06)) for _ in range(70)
    ]
    dense_cluster = [
        (52.52 + rng.uniform(0, 1e-4), 13.43 + rng.uniform(0, 1e-4)) for _ in range(30)
    ]
    road = [(48.0 + 0.004 * step, 11.0 + rng.uniform(0, 1e-3)) for step in range(25)]
    edge_cases = [
        (90.0, 0.0),
        (89.999, 120.0),
        (0.0, 179.999),
        (0.0, -179.999),
        (-40.0, -70.0),
    ]
    coordinates = (
        town + dense_cluster + road + edge_cases + [town[0]] * 8 + [road[-1]] * 2
    )
    return dict(zip(rng.sample(range(-20, 10_000), len(coordinates)), coordinates))


SENSOR_POSITIONS = generate_sensor_positions()
POSITION_ROWS = [
    *(
        (sensor, *SENSOR_POSITIONS[sensor])
        for sensor in [*SENSOR_POSITIONS, *list(SENSOR_POSITIONS)[:9]]
    ),
    *((sensor, 90.0, 180.0) for sensor in list(SENSOR_POSITIONS)[:9]),
    (None, 52.5, 13.4),
    (20_000, 91.0, 0.0),
    (20_001, None, 1.0),
]

parametrize_links_per_task = pytest.mark.parametrize(
    "links_per_task", [LINKS_PER_TASK, 40]
)


@pytest.fixture(scope="module")
def position_rows(spark):
    return positions(spark, POSITION_ROWS)


def compute_haversine_distance_m(sensor_a: int, sensor_b: int) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, SENSOR_POSITIONS[sensor]) for sensor in (sensor_a, sensor_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def find_connected_components(nodes, links) -> list[list]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(map(frozenset, component_by_node.values()))))


def find_pairs_within_radius(radius_m: float) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(SENSOR_POSITIONS, 2)
        if compute_haversine_distance_m(*pair) <= radius_m
    ]


def test_nearest_neighbours_match_brute_force(position_rows):
    expected = []
    for sensor in sorted(SENSOR_POSITIONS):
        nearest = sorted(
            (compute_haversine_distance_m(sensor, neighbour), neighbour)
            for neighbour in SENSOR_POSITIONS
            if neighbour != sensor
        )[:5]
        expected += [
            (sensor, rank, neighbour, pytest.approx(distance_m))
            for rank, (distance_m, neighbour) in enumerate(nearest, 1)
            if distance_m <= 2000
        ]
    assert collect_sorted_rows(find_nearest_sensors(position_rows)) == expected


@parametrize_links_per_task
def test_corridors_match_brute_force(spark, tmp_path, links_per_task):
    corridors = find_connected_components(
        SENSOR_POSITIONS, find_pairs_within_radius(500)
    )
    expected = sorted(
        (sensor, members[0], len(members))
        for members in corridors
        for sensor in members
    )
    folder = write_tables(tmp_path, sensor_positions=POSITION_ROWS)
    assert (
        collect_sorted_rows(sensor_corridors(spark, folder, links_per_task)) == expected
    )


def test_corridor_speed_is_harmonic_mean_of_sensor_speeds(spark, tmp_path):
    sensor_positions = [
        (1, 48.0, 11.0),
        (2, 48.004, 11.0),
        (3, 48.008, 11.0),
        (4, 50.0, 11.0),
        (5, None, None),
    ]
    start = "2014-10-20 08:00:00"
    rows = [
        make_reading(sensor, start, 1, speed)
        for sensor, speed in ((2, 20.0), (3, 80.0), (4, 30.0), (5, 10.0))
    ]
    folder = write_tables(
        tmp_path,
        sensor_positions=sensor_positions,
        pzs_readings=rows[::2],
        aba_readings=rows[1::2],
    )
    assert collect_sorted_rows(corridor_speeds(spark, folder, links_per_task=2)) == [
        (1, start, 3, 2, 1, pytest.approx(32.0), 20.0),
        (4, start, 1, 1, 0, pytest.approx(30.0), 30.0),
    ]


def test_cell_splitting_preserves_connected_components(position_rows):
    nodes_df = get_sensor_locations(position_rows).withColumnRenamed(
        "sensor_id", "node"
    )
    links = collect_sorted_rows(
        build_connectivity_links(nodes_df, 700, direct_comparisons=1)
    )
    assert find_connected_components(
        SENSOR_POSITIONS, links
    ) == find_connected_components(SENSOR_POSITIONS, find_pairs_within_radius(700))
    assert len(links) < len(find_pairs_within_radius(700)) / 3


def test_dense_locations_just_outside_radius_do_not_trigger_cell_splitting(
    spark, monkeypatch
):
    lat_offset = math.degrees(500.0000005 / 6_371_000)
    nodes_df = get_sensor_locations(
        positions(
            spark,
            [(sensor, 48 + sensor % 2 * lat_offset, 11.0) for sensor in range(140)],
        )
    )
    monkeypatch.setattr(proximity, "_split_cells", Mock(side_effect=AssertionError))
    links = collect_sorted_rows(
        build_connectivity_links(nodes_df.withColumnRenamed("sensor_id", "node"), 500)
    )
    assert find_connected_components(range(140), links) == [
        list(range(0, 140, 2)),
        list(range(1, 140, 2)),
    ]


@parametrize_links_per_task
def test_shortest_paths_to_nearest_source_match_brute_force(
    spark, tmp_path, links_per_task
):
    sources = list(SENSOR_POSITIONS)[::20]
    links = [
        (*endpoints, compute_haversine_distance_m(*pair))
        for pair in find_pairs_within_radius(500)
        for endpoints in (pair, pair[::-1])
    ]
    shortest = {
        sensor: (0.0, sensor) if sensor in sources else (math.inf, 0)
        for sensor in SENSOR_POSITIONS
    }
    for _ in SENSOR_POSITIONS:
        for src, dst, weight in links:
            shortest[dst] = min(
                shortest[dst], (shortest[src][0] + weight, shortest[src][1])
            )
    expected = [
        (
            (sensor, source, pytest.approx(length))
            if length < math.inf
            else (sensor, None, None)
        )
        for sensor, (length, source) in sorted(shortest.items())
        if sensor not in sources
    ]
    pzs_rows = [make_reading(sensor) for sensor in [*sources, *sources, None, 30_000]]
    folder = write_tables(
        tmp_path, sensor_positions=POSITION_ROWS, pzs_readings=pzs_rows
    )
    assert (
        collect_sorted_rows(route_to_counting_sensor(spark, folder, links_per_task))
        == expected
    )


@parametrize_links_per_task
def test_jams_are_clustered_across_nearby_sensors_and_adjacent_segments(
    spark, tmp_path, links_per_task
):
    rng = Random(5)
    start = datetime(1969, 12, 31, 22)
    invalid_position_sensor = 20_000
    speeds = {
        (start + QUARTER_HOUR * step, sensor): rng.choice(
            [12.0, 30.0, 55.0, 80.0, 90.0]
        )
        for sensor in [*SENSOR_POSITIONS, invalid_position_sensor]
        for step in rng.sample(range(16), 10)
    }
    jammed_segments = [segment for segment, speed in speeds.items() if speed < 30]
    nearby_pairs = set(map(frozenset, find_pairs_within_radius(500)))
    links = [
        (a, b)
        for a, b in combinations(jammed_segments, 2)
        if abs(a[0] - b[0]) <= QUARTER_HOUR
        and (a[1] == b[1] or {a[1], b[1]} in nearby_pairs)
    ]
    expected = [
        (
            jam[0][1],
            str(jam[0][0]),
            str(jam[-1][0]),
            len(jam),
            len({sensor for _, sensor in jam}),
        )
        for jam in find_connected_components(jammed_segments, links)
    ]
    rows = [
        make_reading(sensor, ts, 1, speed) for (ts, sensor), speed in speeds.items()
    ]
    folder = write_tables(
        tmp_path,
        sensor_positions=POSITION_ROWS,
        pzs_readings=rows[::2],
        aba_readings=rows[1::2],
    )
    assert collect_sorted_rows(jam_clusters(spark, folder, links_per_task)) == sorted(
        expected
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    links = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(301, 400)),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        make_df(spark, "node bigint, other bigint", links), links_per_task=100
    )
    actual = collect_sorted_rows(
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert [members for (members,) in actual] == [
        sorted(chain),
        list(range(300, 400)),
        [500, 501],
    ]


def test_shortest_paths_span_tasks_and_later_iterations_search_fewer_links(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_extended", Mock(wraps=graph._extended))
    links = [
        (node, node + direction, 1.0, node)
        for node in range(1, 40)
        for direction in (-1, 1)
    ]
    links_df = make_df(
        spark, "node bigint, other bigint, step double, region int", links
    )
    sources_df = make_df(
        spark, "node bigint, length double, origin bigint", [(1, 0.0, 8), (39, 0.0, 7)]
    )
    expected = [
        (node, *min((abs(node - 1), 8), (abs(node - 39), 7))) for node in range(41)
    ]
    assert (
        collect_sorted_rows(shortest_routes(links_df, sources_df, links_per_task=20))
        == expected
    )
    first_count, *later_counts = (
        call.args[1].count() for call in graph._extended.call_args_list
    )
    assert first_count == len(links) and sum(later_counts) < len(later_counts) * len(
        links
    )
