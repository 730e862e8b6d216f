"""riverbed: rental, sensor, message, weather, click, sales and enrolment analytics on Spark.

The package is organised in layers:

* ``functions`` - column expressions shared by several jobs (trimming, number
  parsing and formatting, age bands, distributed line numbering);
* ``sources`` - readers and writers (tables, CSV, keyed JSON results, text
  reports, file listings, topic-like record streams);
* ``operators`` - ``DataFrame -> DataFrame`` transforms, usable on batch and,
  where the semantics allow, on streaming frames;
* ``streaming`` - Structured Streaming jobs with checkpoints and sinks;
* ``plans`` - ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
