"""Readers and writers: Parquet and CSV inputs, text and image exports, and versioned tables."""
