"""Streaming jobs that process data as it arrives and resume from their checkpoints after a restart."""
