"""Whole jobs and the table-level entry points of every query."""
