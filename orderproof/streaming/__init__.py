"""Continuous processing of arriving feed rows."""
