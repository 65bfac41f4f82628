"""Runnable reports and batch jobs, each taking (spark, data_dir)."""
