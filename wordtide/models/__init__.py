"""Models trained on titles and messages."""
