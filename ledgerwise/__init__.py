"""ledgerwise: Spark-native analytics for a bank's ledger, transfer and text data.

The package is organised the way a Spark job is:

* ``sources``   - readers that turn raw tables, lines and files into typed DataFrames
* ``functions`` - Column expressions (tokenizers, money arithmetic, code durations)
* ``operators`` - DataFrame -> DataFrame building blocks (ledger, text, joins, graph, ML)
* ``streaming`` - Structured Streaming jobs: replayed batches, running/window alerts
* ``plans``     - end-to-end jobs of ``(spark, data_dir)`` that read the tables and
  return one result DataFrame each

Every operator is lazy and returns a DataFrame; nothing is collected to Spark's driver
except bounded metadata (a convergence scalar, a list of batch numbers, k centres).
"""

__all__ = ["session"]
