"""Predefined queries and jobs. Each takes a session and a data directory and returns a DataFrame.

The data directory is read-only. Jobs that write output use a new workspace under
``spark.checkpoint.dir`` and build their result from that output. Where a result can be expressed in
SQL, the ``sql`` directory contains the equivalent query, and the tests compare the two.
"""
