"""Batch jobs that load, build, correct and publish the warehouse."""
