"""The warehouse's datasets and reports, as ``DataFrame`` plans over the source tables.

A report is a function of a session and a :data:`~depotwise.sources.tables.Source`. The building
blocks that reports and jobs share take the opened tables instead.
"""
