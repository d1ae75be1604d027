"""Models learned from the data: clusters, projections, codebooks, token weights and relevance."""
