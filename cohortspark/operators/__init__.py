"""General-purpose table operators. Each takes and returns DataFrames, so they can be chained with ``transform``."""
