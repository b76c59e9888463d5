"""Batch and streaming readers with explicit schemas."""
