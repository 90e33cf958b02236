"""Batch jobs that build, incrementally load and maintain the warehouse."""
