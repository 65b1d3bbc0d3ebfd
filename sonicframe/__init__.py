"""sonicframe: audio-feature extraction, catalogue and similarity recommendation jobs on Apache Spark.

Subpackages:

* ``sources``: readers and writers with declared schemas (tables, audio listings, CSV exports,
  the append-only feature store).
* ``functions``: column expressions for path keys and array maths.
* ``operators``: DataFrame-to-DataFrame operators (catalogue, features, scaling, neighbours, LSH,
  genres, events, evaluation, collaborative filtering, signals).
* ``plans``: one job per query as a function of ``(spark, tables_dir)``, with reference SQL.
* ``streaming``: message codecs, topic sources, exactly-once batch-folder sinks, the first-n buffer.
"""
