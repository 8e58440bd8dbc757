"""Batch jobs that load, validate and maintain the warehouse."""
