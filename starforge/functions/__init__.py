"""Column-level rules rendered as Spark SQL expressions (see ``cleanse``)."""
