"""A property graph held as two DataFrames.

Vertices carry an ``id`` column; edges carry ``src`` and ``dst``; every other
column is a property.  Graphs are directed multigraphs: edges are never
de-duplicated and self-loops stay.  Referential integrity is not enforced, so
an edge may point at a vertex the vertex table lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a graph stacked into one table: kind 'edge' or 'vertex'.
STACKED_TWEET_COLUMNS = ("kind", "src", "dst", "label", "id", "attrs")


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def register(self, name: str, scope: str = "session") -> None:
        """Expose the graph to SQL as views ``<name>_vertices`` and ``<name>_edges``.

        ``scope='global'`` publishes them application-wide in ``global_temp``.
        """
        if scope == "session":
            self.vertices.createOrReplaceTempView(f"{name}_vertices")
            self.edges.createOrReplaceTempView(f"{name}_edges")
        elif scope == "global":
            self.vertices.createOrReplaceGlobalTempView(f"{name}_vertices")
            self.edges.createOrReplaceGlobalTempView(f"{name}_edges")
        else:
            raise ValueError(f"scope must be 'session' or 'global', not {scope!r}")

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Graph:
        """Cache both tables for repeated queries."""
        return Graph(self.vertices.persist(level), self.edges.persist(level))

    def unpersist(self) -> Graph:
        return Graph(self.vertices.unpersist(), self.edges.unpersist())

    def stacked(self, vertex_cols: dict[str, str], edge_cols: dict[str, str], columns: tuple[str, ...]) -> DataFrame:
        """One table with a ``kind`` column: edge rows, then vertex rows.

        ``vertex_cols``/``edge_cols`` map output column names to source columns;
        output columns a side does not fill are null.
        """
        types = {f.name: f.dataType for f in self.vertices.schema.fields}
        types.update({f.name: f.dataType for f in self.edges.schema.fields})
        out_types = {}
        for mapping in (vertex_cols, edge_cols):
            for out, src in mapping.items():
                out_types[out] = types[src]

        def side(df: DataFrame, kind: str, mapping: dict[str, str]) -> DataFrame:
            cols = []
            for c in columns:
                if c == "kind":
                    cols.append(F.lit(kind).alias("kind"))
                elif c in mapping:
                    cols.append(F.col(mapping[c]).cast(out_types[c]).alias(c))
                else:
                    cols.append(F.lit(None).cast(out_types[c]).alias(c))
            return df.select(*cols)

        return side(self.edges, "edge", edge_cols).unionByName(side(self.vertices, "vertex", vertex_cols))


def stack_tweet_graph(g: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """Stack a tweet graph as ``kind, src, dst, label, id, attrs`` (plus ``keys`` first)."""
    columns = tuple(keys) + STACKED_TWEET_COLUMNS
    return g.stacked(
        vertex_cols={**{k: k for k in keys}, "id": "id", "attrs": "attrs"},
        edge_cols={**{k: k for k in keys}, "src": "src", "dst": "dst", "label": "label"},
        columns=columns,
    )


def stack_kb_graph(g: Graph) -> DataFrame:
    """Stack a dictionary-encoded graph as ``kind, id, name, src, dst, label``."""
    return g.stacked(
        vertex_cols={"id": "id", "name": "name"},
        edge_cols={"src": "src", "dst": "dst", "label": "label"},
        columns=("kind", "id", "name", "src", "dst", "label"),
    )
