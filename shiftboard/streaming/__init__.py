"""Incremental maintenance of the daily feeds and the report as exports arrive."""
