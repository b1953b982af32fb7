"""staffline: hiring-data loading, ingestion and reporting on Apache Spark.

The library is a set of DataFrame functions:

* ``functions``  column expressions that type landed text (ids, hire times, CSV fields).
* ``sources``    readers for headerless CSV folders and upload files, and a commit-marked
                 Parquet state store that makes every write replayable.
* ``operators``  reports, key audits, deduplication and upserts over the hiring tables.
* ``plans``      the jobs built from them: incremental ingestion ticks and drains, uploads,
                 bulk loads and ingestion status.
* ``streaming``  Structured Streaming versions of landing ingestion and upload handling.
* ``jobs``       entry points taking ``(spark, tables_dir)`` that read the hiring tables from
                 Parquet files in one folder and run one job each.
"""

__version__ = "0.1.0"
