"""Readers and writers for input tables, CSV files, text folders, stored tables and scratch space."""
