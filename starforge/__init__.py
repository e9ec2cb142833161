"""starforge: a layered sales warehouse on Spark.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into silver
tables and published as a star schema (customer and product dimensions plus a
sales fact) with marts and reports on top.  Every step is a DataFrame
transformation that Spark plans and distributes; paths, the load clock and label
mappings are arguments.
"""

__version__ = "0.1.0"
