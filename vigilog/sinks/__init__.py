"""Writers for histories, alert records and logs.

Batch outputs go to one ``batch_id=<n>`` partition each (overwritten when a
batch is replayed); appends to logs add new files rather than growing one file.
"""
