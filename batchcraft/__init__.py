"""batchcraft: batch analytics over shopping logs, relations, matrices, text,
wide-column cells, clustering and repeat-buyer classification, written as
Spark DataFrame jobs.

Layout:

* ``sources``   -- table schemas, readers, writers and raw-log parsing
* ``functions`` -- Column-expression helpers shared by the operators
* ``operators`` -- composable DataFrame -> DataFrame operators
* ``plans``     -- named jobs that read the tables of a data folder and return
                   a result DataFrame, ``job(spark, data_dir)``
* ``streaming`` -- Structured Streaming jobs over the shopping log
"""

__version__ = "0.1.0"
