"""Girvan-Newman strategies for splitting a component, ordered from largest to smallest input.

`hubs` detaches all `branches` from a hub vertex at once. `by_twins` searches a component compressed
to its twin-vertex classes (see `folded`). `by_joins` uses only joins and keeps no task-local state.
`sharded` partitions a path table across many tasks, while `tabled` keeps it in one. `tiny` needs no
path table, and `cliques` needs no search. `pieces` contains the shared utilities.
"""
