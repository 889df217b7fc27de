"""Structured Streaming jobs: each landed file or captured change is processed once.

Every job reads its source as a file stream, handles each micro-batch in
``foreachBatch`` and writes the batch's output to a folder named by the batch
id (``.../batch_id=N``) with overwrite, so a replayed batch rewrites the same
rows instead of adding them.  The checkpoint records which source files were
consumed, so a restart neither reads a file twice nor skips one.  State that
later batches need (first-export stamps) is kept the same way, one folder per
batch, and batch N reads only the folders of earlier batches.
"""
