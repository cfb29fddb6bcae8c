"""Readers and writers for input tables, stored tables, bronze files and the statistics API."""
