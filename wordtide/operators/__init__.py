"""Reusable DataFrame transformations shared by the batch plans and streams."""
