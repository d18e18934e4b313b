"""Undirected, unweighted graphs: components, shortest paths, betweenness and communities.

Work is partitioned by connected component. Components whose measured size fits in one task are
processed locally with NumPy, and larger ones with distributed joins.
"""
