"""Fraud analytics on Spark for mobile-money payment logs.

The package validates, cleans and profiles payment tables, derives balance and
amount features, rebalances and splits the rare fraud class reproducibly,
trains and compares MLlib classifiers, evaluates held-out scores and scores new
payments in batch or as a stream. Every job is a Spark DataFrame plan; only
small fitted statistics (means, medians, category lists, model weights) ever
reach the Spark driver.

Layout:

* ``sources``    readers for the payment tables, uploaded CSV files, CSV sink
                 and model storage.
* ``functions``  column expressions and distributed rank helpers shared by
                 the operators.
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, profiling,
                 features, sampling, metrics and model presets.
* ``plans``      whole jobs that read tables from a folder and return results.
* ``streaming``  Structured Streaming versions of the counting and scoring
                 jobs.
"""

__version__ = "0.1.0"
