"""Batch analytics jobs on Spark DataFrames.

The package is organised by role:

* :mod:`batchwork.functions`: column expressions (tokenizers, parsers, rounding).
* :mod:`batchwork.sources` and :mod:`batchwork.sinks`: readers and writers.
* :mod:`batchwork.operators`: DataFrame-to-DataFrame jobs, one module per domain.
* :mod:`batchwork.plans`: complete queries over a folder of tables.
* :mod:`batchwork.streaming`: incremental, restartable versions of the jobs.
"""
