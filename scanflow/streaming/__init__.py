"""Structured Streaming jobs that keep imaging tables and reports current."""
