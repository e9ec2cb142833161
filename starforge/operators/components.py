"""Connected components of a graph given as an edge table, in a logarithmic number of rounds.

The edges are rewired by alternating star operations: every node's larger
neighbours are linked to its smallest neighbour, then every node's smaller
neighbours are.  The graph shrinks towards one star per component, whatever the
order of the ids, so a chain of a million nodes needs a few dozen rounds and not
a million.  Each half round is a grouped minimum (combined before the shuffle)
and one equi-join, which Spark splits when a node has very many neighbours.
Every round is stored in the shared folder, and no edge reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import pin


def _larger_neighbours_to_minimum(edges: DataFrame) -> DataFrame:
    return edges.sparkSession.sql(
        """WITH both AS (SELECT a AS u, b AS v FROM {e} UNION ALL SELECT b, a FROM {e}),
                least AS (SELECT u, least(u, min(v)) AS m FROM both GROUP BY u)
           SELECT both.v AS a, least.m AS b FROM both JOIN least ON both.u = least.u
           WHERE both.v > both.u""", e=edges)


def _smaller_neighbours_to_minimum(edges: DataFrame) -> DataFrame:
    return edges.sparkSession.sql(
        """WITH least AS (SELECT a, min(b) AS m FROM {e} GROUP BY a)
           SELECT DISTINCT a, b FROM (
             SELECT e.b AS a, least.m AS b FROM {e} e JOIN least ON e.a = least.a WHERE e.b > least.m
             UNION ALL SELECT a, m FROM least)""", e=edges)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either one centre or linked to a single one."""
    return edges.sparkSession.sql(
        """SELECT 1 FROM (SELECT a AS node, 1 AS up, 0 AS down FROM {e} UNION ALL SELECT b, 0, 1 FROM {e})
           GROUP BY node HAVING sum(up) > 1 OR (sum(up) = 1 AND sum(down) > 0)""", e=edges).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is its smallest reachable node.

    ``edges`` has two columns of one orderable type, read as undirected links.
    Self-links and links with a null end are ignored, repeated ones count once;
    a node without a link to another node is not returned.
    """
    left, right = edges.columns
    stars = pin(edges.sparkSession.sql(
        f"""SELECT DISTINCT greatest(`{left}`, `{right}`) AS a, least(`{left}`, `{right}`) AS b FROM {{e}}
            WHERE `{left}` <> `{right}`""", e=edges), "components")
    while not _are_stars(stars):
        stars = pin(_smaller_neighbours_to_minimum(_larger_neighbours_to_minimum(stars)), "components")
    return stars.sparkSession.sql(
        "SELECT a AS node, b AS component FROM {s} UNION ALL SELECT DISTINCT b, b FROM {s}", s=stars)
