"""lakeweave: a layered retail lakehouse on Apache Spark.

Raw files, message topics and document snapshots land in bronze tables; silver types,
deduplicates, validates and historises them; gold publishes a star schema of sales,
returns and inventory. Governance (tag-driven masks and row filters) and audit logging
are DataFrame transforms over ordinary tables.
"""

__version__ = "0.1.0"
