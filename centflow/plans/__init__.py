"""Entry points for running every job and report against a snapshot of the input tables.

A plan takes a SparkSession and the snapshot folder and returns a DataFrame. Jobs write only to
working copies, so a plan acts as a dry run and never modifies the snapshot.
Each module has a companion module of DuckDB SQL that independently computes the expected results.
"""
