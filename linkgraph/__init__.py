"""Link analysis on large directed graphs with PySpark.

The library ranks the vertices of a follower graph with a damped random-walk
ranking that shares the rank of dead ends, finds for every vertex the
best-ranked vertex a few links away, and reads and writes the text formats of
the edge, rank and node files that such batch jobs exchange.

Every operator is a plain function that takes and returns Spark DataFrames
built from built-in expressions, so Catalyst plans the work and it runs on a
cluster as it runs on a laptop.
"""

from linkgraph.operators.approximate import (
    approx_heavy_targets,
    approx_page_rank,
    approx_two_hop_reach,
    approx_vertex_count,
)
from linkgraph.operators.structure import (
    degree_histogram,
    dangling_vertices,
    distinct_edges,
    duplicate_edge_report,
    follow_reciprocity,
    graph_profile,
    in_adjacency,
    in_degrees,
    mutual_follows,
    no_inlink_vertices,
    out_adjacency,
    out_degrees,
    reverse_edges,
    self_loops,
    sink_edges,
    source_vertices,
    target_vertices,
    top_followed,
    vertex_degrees,
    vertex_summary,
    vertices,
)
from linkgraph.operators.ranking import (
    dangling_mass,
    damped_scores,
    initial_ranks,
    page_rank,
    page_rank_step,
    page_rank_until_converged,
    rank_contributions,
    rank_mass_by_round,
)
from linkgraph.operators.neighborhood import (
    attach_ranks,
    neighbor_offers,
    top_neighbor_step,
    top_neighbors,
)

__all__ = [
    "approx_heavy_targets",
    "approx_page_rank",
    "approx_two_hop_reach",
    "approx_vertex_count",
    "attach_ranks",
    "duplicate_edge_report",
    "follow_reciprocity",
    "graph_profile",
    "page_rank_until_converged",
    "rank_mass_by_round",
    "top_followed",
    "vertex_summary",
    "dangling_mass",
    "dangling_vertices",
    "damped_scores",
    "degree_histogram",
    "distinct_edges",
    "in_adjacency",
    "in_degrees",
    "initial_ranks",
    "mutual_follows",
    "neighbor_offers",
    "no_inlink_vertices",
    "out_adjacency",
    "out_degrees",
    "page_rank",
    "page_rank_step",
    "rank_contributions",
    "reverse_edges",
    "self_loops",
    "sink_edges",
    "source_vertices",
    "target_vertices",
    "top_neighbor_step",
    "top_neighbors",
    "vertex_degrees",
    "vertices",
]
