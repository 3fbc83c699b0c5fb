"""Whole analyses: the welfare pipeline, its report and the query jobs."""
