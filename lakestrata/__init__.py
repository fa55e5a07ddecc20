"""lakestrata: ingestion and data-quality jobs for a retail lakehouse on Spark.

Raw transaction files and broker messages land in date-partitioned Bronze
tables with row quality flags and lineage; quality checks decide whether a
load may be promoted; Silver conforms and deduplicates; Gold aggregates.
Every job is a DataFrame or Structured Streaming plan.
"""

__version__ = "0.1.0"
