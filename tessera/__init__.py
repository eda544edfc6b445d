"""tessera: machine-learning data preparation, forecasting and evaluation on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (seeded hashing, activations, arrays, text, dates).
* ``operators`` - DataFrame -> DataFrame building blocks (ordering, series, metrics,
  encoders, text, linear algebra, n-gram models, run logs).
* ``sources``   - readers and writers (CSV shards, record files, images, tensors).
* ``models``    - MLlib-backed fitting, forecasting and tuning.
* ``plans``     - end-to-end jobs over named tables, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs that match their batch forms.
"""

__version__ = "0.1.0"
