"""Lexicon sentiment scoring of short social-media posts on Apache Spark.

The library scores posts against a lemma table and a sentiment lexicon,
classifies them with two fixed thresholds, compares the result with gold
labels and reports accuracy and class counts.  Around that core it offers
the data work a team running such a pipeline needs: archive quality
reports, dictionary checks, keyword search over the archive, incremental
and streaming scoring, and approximate dashboards.

Every job is a plan of DataFrame operations, so Catalyst prunes columns,
pushes filters into the Parquet scans and fuses the row-level work into
whole-stage generated code.  Python only runs inside tasks where Spark has
no built-in operator (the per-post state of the streaming deduplication).

Layout:

* ``functions``  - column expressions (text cleaning, classification, labels)
* ``sources``    - table and file readers with declared schemas, and writers
* ``operators``  - DataFrame to DataFrame building blocks
* ``plans``      - the jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming versions of the archive jobs
"""

__version__ = "0.1.0"
