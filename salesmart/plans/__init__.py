"""Batch jobs for warehouse setup, ingestion, validation, transformation and export."""
