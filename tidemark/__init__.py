"""Spark jobs for loading, replicating and auditing e-commerce source tables.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame building blocks), ``sources`` (tables, CSV, JDBC, versioned
publishing), ``plans`` (jobs of a session and a data folder) and
``streaming`` (file streams, keyed state).
"""
