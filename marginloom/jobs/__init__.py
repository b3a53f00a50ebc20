"""Idempotent batch jobs that read a folder of tables and write their output."""
