"""Compare iterative spatial jobs and their operators with brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hyeto.operators.components import with_component
from hyeto.operators.sql import HOURLY_READINGS, SILVER, VALID_POSITION
from hyeto.sources.dataset import load
from hyeto.spatial.gap_filling import fill_missing_temperature, fill_temperatures
from tests.helpers import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def distances(positions):
    lat, lon = np.radians(np.array(positions, float)).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def find_connected_components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        yield component


def expected_systems(data_dir):
    cells = fetch_sql_rows(
        f"""SELECT hour_start, place_id, latitude, longitude, rain_1h
        FROM {HOURLY_READINGS} WHERE rain_1h > 0 AND {VALID_POSITION}""",
        data_dir,
    )
    cells_by_hour, edges = defaultdict(list), []
    cells_by_key = {(cell[0].timestamp(), cell[1]): cell for cell in cells}
    for (seconds, place_id), cell in cells_by_key.items():
        cells_by_hour[seconds].append(cell)
        edges.append((cell, cells_by_key.get((seconds + 3600, place_id), cell)))
    for hour_cells in cells_by_hour.values():
        neighbour_pairs = np.argwhere(
            distances([cell[2:4] for cell in hour_cells]) <= 30
        )
        edges += [(hour_cells[a], hour_cells[b]) for a, b in neighbour_pairs if a < b]
    return sorted(
        (
            *min(component)[:2],
            max(component)[0],
            len(component),
            len({cell[1] for cell in component}),
        )
        + (max(cell[4] for cell in component),)
        for component in find_connected_components(cells, edges)
    )


def expected_fills(data_dir):
    places = fetch_sql_rows(
        f"""SELECT place_id, arg_max(latitude, timestamp) a, arg_max(longitude, timestamp) o
        FROM {SILVER} WHERE {VALID_POSITION} GROUP BY 1""",
        data_dir,
    )
    adjacency = distances([place[1:] for place in places]) <= 30
    temps_by_hour = defaultdict(dict)
    for hour, place_id, temp in fetch_sql_rows(
        f"""SELECT date_trunc('hour', timestamp) h, place_id, arg_max(temp, timestamp) t
        FROM {SILVER} GROUP BY 1, 2""",
        data_dir,
    ):
        temps_by_hour[hour][place_id] = temp

    rows = []
    for hour, temps in temps_by_hour.items():
        values = np.array([temps.get(place[0]) for place in places], float)
        for iteration in range(1, len(places) + 1):
            previous = values.copy()
            source_mask = adjacency & ~np.isnan(previous)
            fillable_indices = np.flatnonzero(
                np.isnan(previous) & source_mask.any(axis=1)
            )
            for n in fillable_indices:
                values[n] = previous[source_mask[n]].mean()
                rows.append(
                    (places[n][0], hour, values[n], iteration, source_mask[n].sum())
                )
            if not len(fillable_indices):
                break
        rows += [
            (places[n][0], hour, None, None, None)
            for n in np.flatnonzero(np.isnan(values))
        ]
    return sorted(rows)


def test_gap_filling_matches_reference_implementation(spark, map_dir):
    assert_same_rows(
        collect_sorted_rows(fill_missing_temperature(spark, map_dir)),
        expected_fills(map_dir),
    )


@pytest.mark.parametrize("data, leaf_size", [("odd_dir", 4), ("crowded_dir", 32)])
def test_gap_filling_with_bounding_box_aggregation_matches_reference(
    spark, work, request, data, leaf_size
):
    data_dir = request.getfixturevalue(data)
    readings_df = load(spark, data_dir, "silver_readings")
    filled_df = fill_temperatures(readings_df, work, leaf_size=leaf_size)
    assert_same_rows(collect_sorted_rows(filled_df), expected_fills(data_dir))


def test_connected_components_of_chains_stars_and_cycles_across_partitions(spark, work):
    rng = random.Random(3)
    nodes = rng.sample(range(-(10**6), 10**6), 1500) + [2**63 - 1, -(2**63)]
    chain = nodes[:700]
    star = nodes[700:1100]
    rest = nodes[1100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (rest[-1], rest[-2]),
    ]
    edges += [(rng.choice(rest), rng.choice(rest)) for _ in range(200)]

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = defaultdict(set)
    for node, component in with_component(
        nodes_df, "node", edges_df, work, edges_per_task=100
    ).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )
