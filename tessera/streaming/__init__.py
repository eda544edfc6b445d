"""Structured Streaming jobs whose final results equal their batch forms."""
