"""Structured Streaming versions of the summarizing jobs: results kept
current as files land, with checkpointed state, exactly-once result tables
and quarantines for lines a job cannot use."""
