"""Readers that turn stored tables into typed, cleaned DataFrames."""
