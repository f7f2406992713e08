"""fareflow: surge-pricing analytics for high-volume for-hire trip records on Spark.

The package is organised by what each layer does:

* ``fareflow.sources``   - reading trip files whose schemas drift, the zone and
  platform lookups, and the feature checkpoint.
* ``fareflow.functions`` - column expressions shared by many operators.
* ``fareflow.operators`` - pure ``DataFrame -> DataFrame`` steps (cleaning,
  features, baselines, demand, encoding, evaluation).
* ``fareflow.plans``     - whole jobs and reports that read a data folder and
  return a DataFrame.
* ``fareflow.streaming`` - the same logic over trip files that arrive as a stream.
"""

__version__ = "0.1.0"
