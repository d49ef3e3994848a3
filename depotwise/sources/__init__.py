"""Readers for the source tables, databases, SQL files, landed CSV files and recorded calls."""
