"""Batch jobs: each reads input directories, chains operators and publishes the result."""
