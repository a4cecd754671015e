"""Batch jobs. Each reads from an input root, writes under an output root and is safe to rerun."""
