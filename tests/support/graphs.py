"""Reference implementations of PageRank and connected components."""

from collections import Counter


def page_rank(nodes, edges, iterations=20):
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        {
            "node": node,
            "n_in": in_degree[node],
            "n_out": out_degree[node],
            "score": scores[node],
        }
        for node in nodes
    ]


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for source, target in edges:
        if component_by_node[source] is not component_by_node[target]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node |= dict.fromkeys(merged, merged)
    return [
        {"node": node, "group_id": min(component), "group_size": len(component)}
        for node, component in component_by_node.items()
    ]
