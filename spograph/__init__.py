"""Graph analytics over subject-predicate-object data on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (parsers,
readers, JSON export), ``operators`` (graph operators and algorithms),
``plans`` (jobs over a folder of tables), ``streaming`` (streaming jobs).
"""

from spograph.graph import Graph

__all__ = ["Graph"]
