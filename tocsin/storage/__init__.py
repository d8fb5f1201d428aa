"""Parquet tables for posts, points and the results that streaming jobs maintain."""
