"""Structured Streaming forms of the harvest jobs.

Every stream reads capture files as they land, keeps its rule's state in the
checkpointed state store and writes each micro-batch idempotently (a batch
replayed after a failure overwrites its own output folder), so a restart
from the checkpoint neither loses nor repeats rows.
"""
