"""Incremental, file-driven loads on Structured Streaming.

Files landing in a folder are the units of work. The file source remembers
which files it has committed in the checkpoint folder, so a file offered
again, or a restart after a stop, never loads a file twice; each micro-batch
takes one file (``maxFilesPerTrigger=1``) and is committed on its own.
``foreachBatch`` may replay the last batch after a failure, so every batch
write is idempotent: keyed by the batch id (appends) or a keyed merge.
"""
