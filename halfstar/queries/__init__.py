"""Predefined queries over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a job write its tables to a scratch folder; call the job in ``plans`` or
``streaming`` directly to keep them. Each query that can be expressed in SQL is followed by a DuckDB
reference statement, written for clarity rather than performance. The tests compare the two results.
"""
