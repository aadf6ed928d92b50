"""marquee: ratings, catalog, text, graph, purchase, weather and post analytics on Spark.

Every operator takes and returns DataFrames; every job in ``marquee.plans``
takes a SparkSession and the folder holding the input tables and returns the
result DataFrame. Work that must survive lost executors (iterative graph
rounds, stream state, written tables) lives under the folder the session names
in ``spark.checkpoint.dir``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
