"""Tests comparing connected components, shortest paths and transitive closure with in-memory reference algorithms."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from streetmill.operators.closure import transitive_closure
from streetmill.operators.components import connected_components
from streetmill.operators.paths import find_nearest_sources
from streetmill.plans.relations import relation_closure
from streetmill.plans.roads import distance_to_bus_stop, road_components
from tests.support import (
    assert_same_rows,
    components,
    distance_m,
    located_nodes,
    read_table,
    tag_values,
)


def with_component_sizes(component_by_vertex):
    sizes = Counter(component_by_vertex.values())
    return [
        (vertex, component, sizes[component])
        for vertex, component in component_by_vertex.items()
    ]


def road_points(data_dir):
    members_by_road = {
        road: set() for road in tag_values(data_dir, "ways_tags", "highway")
    }
    for row in read_table(data_dir, "ways_nodes"):
        members_by_road.get(row["id"], set()).add((row["member_pos"], row["node_id"]))
    return {
        road: [node for _, node in sorted(members)]
        for road, members in members_by_road.items()
    }


def dijkstra(graph, sources):
    distances = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in graph[node].items():
                heapq.heappush(queue, (distance + length, neighbour))
    return distances


def test_connected_components_of_long_chains_and_hub_across_tasks(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    edges = [
        *pairwise(ids[:1200]),
        *pairwise(range(500)),
        *((ids[1200], leaf) for leaf in ids[1201:2200]),
    ]
    edges += [*zip(ids[2200:2600], ids[2600:]), (777, 777), *edges[:50]]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), max_task_edges=400
    )
    assert_same_rows(result_df, with_component_sizes(components(edges)))


def test_road_components(spark, data_dir):
    roads_by_node = defaultdict(list)
    for road, nodes in road_points(data_dir).items():
        for node in [*nodes, ("itself", road), ("itself", road)]:
            roads_by_node[node].append(road)
    edges = [pair for roads in roads_by_node.values() for pair in pairwise(roads)]
    assert_same_rows(
        road_components(spark, data_dir), with_component_sizes(components(edges))
    )


def test_shortest_paths_across_graph_partitions_and_split_hub(spark):
    rng, graph = random.Random(2), defaultdict(dict)
    grid_edges = [
        (node, node + step)
        for node in range(380)
        for step in (1, 20)
        if rng.random() < 0.75
    ]
    for a, b in [*grid_edges, *((210, leaf) for leaf in range(1000, 1400))]:
        graph[a][b] = graph[b][a] = rng.choice([0.0, 1.0, 2.5, 7.0])
    rows = [(a, b, length) for a in graph for b, length in graph[a].items() if a < b]
    edges_df = spark.createDataFrame(
        rows, "node_id bigint, next_id bigint, length double"
    )
    sources = [min(graph), 1399]
    sources_df = spark.createDataFrame(zip([*sources, -1]), "node_id bigint")
    result_df = find_nearest_sources(
        edges_df, sources_df, ["node_id", "next_id"], max_district_links=150
    )
    assert_same_rows(result_df.drop("source"), dijkstra(graph, sources).items())
    distances_by_source = {source: dijkstra(graph, [source]) for source in sources}
    assert all(
        distances_by_source[source][node] == distance
        for node, distance, source in result_df.collect()
    )


def test_distance_to_bus_stop(spark, data_dir):
    coords, graph = located_nodes(data_dir), {}
    for nodes in road_points(data_dir).values():
        graph |= {node: {} for node in nodes if node in coords and node not in graph}
        for a, b in pairwise(nodes):
            if a in coords and b in coords:
                graph[a][b] = graph[b][a] = distance_m(coords[a], coords[b])
    highways = tag_values(data_dir, "nodes_tags", "highway")
    stops = {node for node in graph if "bus_stop" in highways.get(node, ())}
    distances = dijkstra(graph, stops)

    rows = distance_to_bus_stop(
        spark, data_dir, district_links=len(graph) // 10 + 20
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(node, distances.get(node)) for node in graph]
    )
    distances_by_stop = {stop: dijkstra(graph, [stop]) for stop in stops}
    for node, distance, stop in rows:
        assert (
            stop is None
            if distance is None
            else distances_by_stop[stop][node] == pytest.approx(distance, abs=1e-6)
        )


def test_transitive_closure_of_long_cycle_with_shortcut(spark):
    edges = [*pairwise([*range(20), 0]), (0, 10)]
    graph = defaultdict(dict)
    for parent, child in edges:
        graph[parent][child] = 1
    expected = [
        (parent, child, int(depth) + 1)
        for parent in range(20)
        for child, depth in dijkstra(graph, graph[parent]).items()
    ]
    assert_same_rows(
        transitive_closure(spark.createDataFrame(edges, "parent int, child int")),
        expected,
    )


def test_relation_closure(spark, data_dir):
    graph = defaultdict(dict)
    for row in sorted(
        read_table(data_dir, "raw_elements"), key=lambda row: row["element_pos"]
    ):
        if row["kind"] == "relation" and row["id"] is not None:
            members = [
                (entry["member_kind"], entry["member_ref"])
                for entry in row["members"] or []
                if entry
            ]
            graph["relation", row["id"]] = {
                member: 1 for member in members if None not in member
            }
    expected = [
        (relation[1], *member, int(depth) + 1)
        for relation in list(graph)
        for member, depth in dijkstra(graph, graph[relation]).items()
    ]
    assert_same_rows(relation_closure(spark, data_dir), expected)
