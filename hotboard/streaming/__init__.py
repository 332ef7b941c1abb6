"""Structured Streaming jobs over the landing directory."""

__all__ = []
