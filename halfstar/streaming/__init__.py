"""Streaming jobs that incrementally update tables from incoming files and the live rating feed."""
