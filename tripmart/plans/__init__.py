"""Idempotent batch jobs that load, rebuild and maintain the stored tables."""
