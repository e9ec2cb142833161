"""Customer identity clusters: customer ids that share a number in any record version, through any chain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.operators.components import connected_components
from starforge.session import pin


def identity_edges(raw_customers: DataFrame) -> DataFrame:
    """Distinct (id, normalised number) links of all record versions."""
    return raw_customers.sparkSession.sql(
        """SELECT DISTINCT cst_id AS id, upper(trim(cst_key)) AS k FROM {raw}
           WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL""", raw=raw_customers)


def connected_labels(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id of the id's connected component.

    Every id of a number is linked to the number's smallest id, so a number that
    very many ids share costs one link for each of them.
    """
    spark = edges.sparkSession
    links = spark.sql("""SELECT e.id, m.least FROM {e} e JOIN (SELECT k, min(id) AS least FROM {e} GROUP BY k) m
                         ON e.k = m.k""", e=edges)
    return spark.sql("""SELECT i.id, coalesce(c.component, i.id) AS label
                        FROM (SELECT DISTINCT id FROM {e}) i LEFT JOIN {c} c ON i.id = c.node""",
                     e=edges, c=connected_components(links))


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Per customer id: its cluster (smallest id), the cluster's distinct ids and numbers."""
    edges = pin(identity_edges(raw_customers), "identity-edges")
    labels = pin(connected_labels(edges), "identity-labels")
    return raw_customers.sparkSession.sql(
        """WITH sizes AS (SELECT label, count(1) AS cluster_size FROM {l} GROUP BY label),
                keys AS (SELECT l.label, count(DISTINCT e.k) AS keys FROM {e} e JOIN {l} l ON e.id = l.id
                         GROUP BY l.label)
           SELECT l.id AS cst_id, l.label AS cluster_id, s.cluster_size, k.keys
           FROM {l} l JOIN sizes s ON l.label = s.label JOIN keys k ON l.label = k.label""",
        l=labels, e=edges)


def customer_master(clusters: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per identity cluster: its newest silver customer record and the sales of all its accounts.

    A customer in no cluster stands alone.  ``master_id`` is the smallest id.  Of
    records with one date that of the lowest id is taken; a null date is older
    than any other.  Sales are summed per account and order first, so an account with very
    many lines brings few rows to the join.
    """
    spark = customers.sparkSession
    record = "cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"
    members = pin(spark.sql(
        f"""SELECT c.cst_id, {record}, coalesce(g.cluster_id, c.cst_id) AS master_id
            FROM {{c}} c LEFT JOIN {{g}} g ON c.cst_id = g.cst_id""", c=customers, g=clusters), "cluster-members")
    # ~cst_id falls as cst_id rises.
    return spark.sql(
        f"""WITH people AS (SELECT master_id, count(1) AS accounts,
                              max_by(struct({record}), struct(cst_create_date, ~cst_id)) AS r
                            FROM {{m}} GROUP BY master_id),
                 bought AS (SELECT m.master_id, count(DISTINCT s.sls_ord_num) AS orders, sum(s.amount) AS amount
                            FROM (SELECT sls_cust_id, sls_ord_num, sum(sls_sales) AS amount FROM {{s}}
                                  WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id, sls_ord_num) s
                            JOIN {{m}} m ON s.sls_cust_id = m.cst_id GROUP BY m.master_id)
            SELECT p.master_id, p.accounts, r.cst_key AS customer_number, r.cst_firstname AS first_name,
              r.cst_lastname AS last_name, r.cst_marital_status AS marital_status, r.cst_gndr AS gender,
              r.cst_create_date AS create_date, coalesce(b.orders, 0) AS orders,
              CAST(coalesce(b.amount, 0) AS BIGINT) AS sales_amount
            FROM people p LEFT JOIN bought b ON p.master_id = b.master_id""", m=members, s=sales)


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT cst_id AS id, upper(trim(cst_key, ' ')) AS k FROM crm_cust_info
                         WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM edges a JOIN edges b ON a.k = b.k),
reach(id, other) AS (SELECT a, b FROM pairs
                     UNION SELECT r.id, p.b FROM reach r JOIN pairs p ON r.other = p.a),
labels AS (SELECT id, min(other) AS label FROM reach GROUP BY id),
sizes AS (SELECT label, count(*) AS cluster_size FROM labels GROUP BY label),
keys AS (SELECT l.label, count(DISTINCT e.k) AS keys FROM edges e JOIN labels l ON e.id = l.id GROUP BY l.label)
SELECT l.id AS cst_id, l.label AS cluster_id, s.cluster_size, k.keys
FROM labels l JOIN sizes s ON l.label = s.label JOIN keys k ON l.label = k.label
"""

CUSTOMER_MASTER_SQL = f"""
, clusters AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
members AS (SELECT c.*, coalesce(g.cluster_id, c.cst_id) AS master_id
            FROM s_cust c LEFT JOIN clusters g ON c.cst_id = g.cst_id),
newest AS (SELECT *, count(*) OVER (PARTITION BY master_id) AS accounts,
             row_number() OVER (PARTITION BY master_id ORDER BY cst_create_date DESC NULLS LAST, cst_id) AS pick
           FROM members),
bought AS (SELECT m.master_id, count(DISTINCT s.sls_ord_num) AS orders, sum(s.sls_sales) AS amount
           FROM s_sales s JOIN members m ON s.sls_cust_id = m.cst_id GROUP BY m.master_id)
SELECT n.master_id, n.accounts, n.cst_key AS customer_number, n.cst_firstname AS first_name, n.cst_lastname AS last_name,
  n.cst_marital_status AS marital_status, n.cst_gndr AS gender, n.cst_create_date AS create_date,
  coalesce(b.orders, 0) AS orders, CAST(coalesce(b.amount, 0) AS BIGINT) AS sales_amount
FROM newest n LEFT JOIN bought b ON n.master_id = b.master_id WHERE n.pick = 1
"""
