"""Readers and writers: input tables, CSV files, the warehouse and incremental stores."""
