"""Standalone examples of each step in the lake jobs, to run on the landing tables or copy into a new job."""
