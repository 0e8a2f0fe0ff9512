"""Runs composed from the operators: lazy layers, stored pipeline, jobs."""
