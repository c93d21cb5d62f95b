"""Predefined queries, each taking a Spark session and the path to a directory of Parquet tables.

Queries write any outputs to the scratch directory; call the job in ``txnlens.plans`` or
``txnlens.streaming`` to choose the output path. The ``*_sql`` modules provide independent reference
implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
