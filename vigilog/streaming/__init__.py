"""Structured Streaming jobs over landed files.

Each job reads a folder that files land in, one or a few files per trigger in
landing order (file modification time), keeps its offsets and state in a
checkpoint, and writes each micro-batch's output to its own
``batch_id=<n>`` partition.  A replayed batch overwrites its own partition, so
a restart after a failure neither loses nor repeats output.
"""
