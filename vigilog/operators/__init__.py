"""DataFrame-to-DataFrame operators shared by the batch plans and the streaming jobs."""
