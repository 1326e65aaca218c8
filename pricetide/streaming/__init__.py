"""Structured Streaming jobs that incrementally update a site's tables as input files arrive.

Each job processes the available data, stops, and returns its table. Calling it again with the same
`output_dir` resumes from its checkpoint. Late data is always accepted, so there are no watermarks,
and state that grows with the offers is kept in day-partitioned tables instead of the state store.
A stream needs exclusive use of its output folder; batch runs should write elsewhere.
"""
