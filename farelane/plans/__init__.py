"""Batch jobs, each reading from a source folder and writing to a target folder."""
