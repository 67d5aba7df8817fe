"""Batch jobs that write feature folders, exports, archives and incrementally maintained tables."""
