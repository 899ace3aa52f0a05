"""Batch jobs, organized into one package per subject area.

In each package, transformations take DataFrames with the processed tables' schemas, jobs take their
output paths, and ``queries`` runs them over a folder of exports with the signature ``(spark, folder)``.
"""
