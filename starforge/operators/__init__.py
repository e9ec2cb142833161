"""Table-level operators reused by the layers: deduplication, distributed
numbering and ranking, and connected components."""
