"""vigia: a Spark-native monitor for hate speech and political polarization in social-media posts.

The package is a set of ``DataFrame -> DataFrame`` operators shared by batch and streaming jobs:

* ``vigia.functions``  Column expressions (text cleaning, lexicon matching, scores, time, rounding).
* ``vigia.operators``  per-post classification, history reports, monitors, corpus preparation, serving.
* ``vigia.sources``    readers and writers for topics, JSON-lines files, tables and report documents.
* ``vigia.streaming``  Structured Streaming jobs built from the same operators.
* ``vigia.plans``      named jobs over a folder of input tables, ``(spark, root) -> DataFrame``.
"""

__version__ = "0.1.0"
