"""tidemark: snapshot copies of relational tables and change-log processing on Spark.

Sub-packages:

* ``sources``   - whole-table and split-range reads (files, JDBC), copy settings
* ``functions`` - column expressions: change-event parsing, typed images, ranges
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - multi-step jobs: snapshot copies, change tables
* ``sinks``     - destination tables with staged replacement
* ``streaming`` - Structured Streaming change ingestion and monitoring
* ``jobs``      - ready-made jobs over a folder of source tables
"""

__version__ = "0.1.0"
