"""DataFrame-to-DataFrame operators: summaries, joins, similarity, graph, models."""
