"""Operators that turn a crawled or collected corpus into training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of one folder. Functions that run inside tasks are imported by
the executors, so ship the package with ``--py-files`` on a cluster.
"""
