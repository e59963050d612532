"""Brute-force reference implementations of the graph algorithms."""

from collections import defaultdict

import numpy as np


def components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def shortest_paths(edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: index for index, node in enumerate(nodes)}
    dist = np.full((len(nodes), len(nodes)), np.inf)
    for src, dst, weight in edges:
        dist[node_index[src], node_index[dst]] = weight
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    return {
        (nodes[i], nodes[j]): int(dist[i, j])
        for i, j in zip(*np.nonzero(np.isfinite(dist)))
        if i != j
    }


def pagerank(nodes, edges, damping):
    out_weights = defaultdict(int)
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        teleport_mass = sum(
            score * (1 - damping if out_weights[node] else 1)
            for node, score in scores.items()
        )
        next_scores = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for src, dst, weight in edges:
            next_scores[dst] += damping * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores
