"""Batch jobs that chain operators with their inputs and outputs."""
