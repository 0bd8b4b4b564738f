"""Reusable DataFrame transformations for the jobs. None of them depends on an input path."""
