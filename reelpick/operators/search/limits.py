"""Size thresholds for choosing a search strategy. They do not affect the results."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SearchLimits:
    # Maximum catalog size to broadcast to every task.
    broadcast_bytes: int = 64 << 20
    # Maximum vocabulary size at which sparse vectors are treated as dense.
    dense_terms: int = 256
    # Number of dense vectors per side of a tile.
    block_size: int = 1 << 16
    # Maximum number of movies with identical vectors to deduplicate into one row.
    copies_per_row: int = 256
    # Terms in more movies than this are searched in tiles, since a join would shuffle more data than their vectors.
    partners_per_term: int = 8
