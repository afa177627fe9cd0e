"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data, or that read a store or snapshot, also accept `work_dir`. If it is set, they read and extend
the output of earlier jobs there; otherwise they use a new directory under the cluster's shared checkpoint directory.

All queries count duplicate discharge and runoff rows once, and treat both null and NaN as missing.
"""
