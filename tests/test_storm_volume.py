"""Shuffle volume tests for the storm arrival forecast, using synthetic weather data."""

import random

import pytest
from pyspark.sql.functions import floor

from hyeto.operators import components
from tests import test_shuffle_volume as volume

weather_dir = volume.weather_dir
shuffles_in = volume.shuffles_in


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_component_id_is_minimum_node_id(spark, work, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(components, "_MAX_BROADCAST_NODES", broadcast_nodes)
    nodes = random.Random(1).sample(range(-200, 200), 241)
    chains = [nodes[start : start + 40] for start in range(0, len(nodes), 40)]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    nodes_df = spark.createDataFrame([(node,) for node in [*nodes, None]], "node long")
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labeled_nodes = components.with_component(
        nodes_df,
        "node",
        edges_df,
        work,
        edges_per_task=100,
        bundle=lambda node: floor(node / 24),
    ).collect()
    assert len(labeled_nodes) == len(nodes) + 1
    assert dict(labeled_nodes) == {None: None} | {
        node: min(chain) for chain in chains for node in chain
    }
