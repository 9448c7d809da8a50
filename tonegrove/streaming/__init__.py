"""Structured Streaming jobs.

Each job reads from `topic` or `source`. Without one, it replays the matching table in the data
directory, which is how archived logs are backfilled. By default, a job processes all available
data and returns its final table. With a trigger interval in `every`, such as '30 seconds', it keeps
running against a topic, a directory or a table written by another job. When restarted with the same
`out_dir`, it resumes from its checkpoint. Jobs that use stateful deduplication keep their state
indefinitely unless `remember` sets a retention period, such as '7 days'.
"""
