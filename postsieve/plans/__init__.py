"""Predefined queries. Each takes `(spark, folder)`, where `folder` contains the mail tables, and returns a DataFrame.

Queries that run a job write its output to a scratch folder. To keep that output, call the job
directly from `postsieve.jobs` or `postsieve.streaming`.
"""
