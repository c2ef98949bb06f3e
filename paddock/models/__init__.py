"""Spark ML pipelines for the linear and forest models."""
