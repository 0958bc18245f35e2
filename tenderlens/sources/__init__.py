"""Readers and writers for input tables, the raw layer, job outputs, the catalog and the remote feed."""
