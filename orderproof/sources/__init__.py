"""Feeds in, tables and extracts out."""
