"""Structured Streaming versions of the write paths.

Every stream reads Parquet files as they land in a folder, keeps its
progress in a checkpoint, and writes each micro-batch's output as a
``batch_id`` partition that a replayed batch replaces, so a restart neither
loses nor repeats rows. State that must outlive a batch (ids already seen,
alert states) is read back from those outputs, so it lives in the shared
folder and not in executor memory.
"""
