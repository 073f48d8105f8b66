"""tunegraph: a music knowledge graph built and queried with Spark DataFrames.

Raw track files, annotation documents and a mismatch log become thirteen
staging tables, a property graph (bulk or incremental merge profile), graph
exports, and path and aggregate queries answered as DataFrame joins.
"""

__version__ = "0.1.0"
