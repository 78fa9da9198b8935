"""Reusable relational, quality, profiling, dimensional and ML operators."""
