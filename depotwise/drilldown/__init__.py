"""Intermediate results of the two warehouse jobs, exposed as individual datasets.

Use them to trace a suspicious published row through each transformation. They run the same code as
the jobs, over all branches and divisions, and retain the keys that the published tables omit.
"""
