"""Batch jobs that stage, check, load and publish.

Each module has entry points that take their sources and targets, and functions of a session and a
:data:`~depotwise.sources.tables.Source` that run the whole job into scratch folders.
"""
