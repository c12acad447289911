"""Streaming jobs over the complaint export, restartable from their checkpoints."""
