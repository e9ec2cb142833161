"""Removal of boilerplate lines that appear on many sites.

Every line is known by a 64-bit hash.  One aggregation over all lines gives, for
each hash, a HyperLogLog sketch of the sites that carry it and the first
document that does; sketches of the same line merge before and after the
shuffle, so a line in a third of all documents costs no more than any other.
Where the estimate lies too close to the threshold to be trusted, the sites are
counted exactly.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import pin

# Low enough for a passage in a dozen or more documents even if a third of all documents come from one site.
LEAST_SITES = 5
SKETCH_BITS = 10
# Three standard errors of a sketch with 2^10 registers.
MARGIN = 0.1

_LINES = """SELECT doc_id, site, posexplode(split(text, '\\n')) AS (at, line) FROM {docs}"""


def shared_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of lines on at least ``least_sites`` distinct sites, with ``sites`` and the smallest ``first_doc``.

    ``docs`` has ``doc_id``, ``site`` and ``text``.  Lines are compared without
    outer white space; blank lines never count, nor does a null site.
    """
    spark = docs.sparkSession
    low, high = least_sites * (1 - MARGIN), least_sites * (1 + MARGIN)
    spread = pin(spark.sql(
        f"""SELECT line, first_doc, hll_sketch_estimate(sites) AS sites FROM (
              SELECT xxhash64(trim(line)) AS line, hll_sketch_agg(site, {SKETCH_BITS}) AS sites, min(doc_id) AS first_doc
              FROM ({_LINES}) WHERE trim(line) <> '' AND site IS NOT NULL GROUP BY 1)
            WHERE hll_sketch_estimate(sites) >= {low}""", docs=docs), "line-spread")
    exact = spark.sql(
        f"""SELECT line, count(1) AS sites FROM (
              SELECT DISTINCT l.line, l.site FROM (SELECT xxhash64(trim(line)) AS line, site FROM ({_LINES})
                                                   WHERE trim(line) <> '' AND site IS NOT NULL) l
              LEFT SEMI JOIN (SELECT line FROM {{spread}} WHERE sites <= {high}) s ON l.line = s.line)
            GROUP BY line""", docs=docs, spread=spread)
    return spark.sql(
        f"""SELECT s.line, s.first_doc, coalesce(e.sites, s.sites) AS sites
            FROM {{s}} s LEFT JOIN {{e}} e ON s.line = e.line WHERE coalesce(e.sites, s.sites) >= {least_sites}""",
        s=spread, e=exact)


def remove_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                        least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, and the counts ``n_lines`` and ``n_removed``.

    A shared line stays in the document with the smallest id that has it and
    goes from all others, so no text is lost altogether.  A null text stays null
    with no lines; a document that loses every line has an empty text.  Rows
    with a null id stay as they are; of different texts under one id each loses its
    own shared lines.  Columns named ``n_lines`` or ``n_removed``
    are replaced.
    """
    spark = docs.sparkSession
    slim = docs.selectExpr(f"`{doc_id}` AS doc_id", f"CAST(`{site}` AS STRING) AS site", f"`{text}` AS text")
    shared = pin(shared_lines(slim, least_sites), "shared-lines")
    cuts = spark.sql(
        f"""SELECT l.doc_id, l.version, collect_set(l.at) AS cuts
            FROM (SELECT doc_id, version, at, xxhash64(trim(line)) AS line FROM (
                    SELECT doc_id, xxhash64(text) AS version, posexplode(split(text, '\\n')) AS (at, line) FROM {{docs}})
                  WHERE trim(line) <> '') l
            JOIN {{s}} s ON l.line = s.line WHERE l.doc_id <> s.first_doc GROUP BY l.doc_id, l.version""", docs=slim, s=shared)
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    # The outer transform binds the split lines once for all positions.
    cleaned = f"""transform(array(split(d.`{text}`, '\\n')), lines -> array_join(transform(
                    array_except(sequence(0, size(lines) - 1), c.cuts), i -> lines[i]), '\\n'))[0]"""
    columns = ", ".join(f"CASE WHEN c.cuts IS NULL THEN d.`{c}` ELSE {cleaned} END AS `{c}`" if c == text
                        else f"d.`{c}`" for c in kept)
    return spark.sql(
        f"""SELECT {columns}, CAST(coalesce(size(split(d.`{text}`, '\\n')), 0) AS BIGINT) AS n_lines,
                   CAST(coalesce(size(c.cuts), 0) AS BIGINT) AS n_removed
            FROM {{d}} d LEFT JOIN {{c}} c ON d.`{doc_id}` = c.doc_id AND xxhash64(d.`{text}`) = c.version""", d=docs, c=cuts)
