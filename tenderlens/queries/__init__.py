"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job write its outputs to scratch space, then read them back and return the result.
"""
