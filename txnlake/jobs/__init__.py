"""Idempotent batch jobs that apply the plans to stored tables."""
