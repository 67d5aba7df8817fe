"""Ingestion of raw lines from delivered files into typed rows, with reports on rejected records."""
