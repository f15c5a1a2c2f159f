"""Batch jobs that publish tables, exports and reports under a target directory."""
