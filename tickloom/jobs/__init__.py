"""Batch jobs, each running one task end to end between input and output locations.

``mode`` is a Spark save mode. Unless a job is designed to append or replace data, it fails if the
output folder already exists and ``mode`` is not ``"overwrite"``.
"""
