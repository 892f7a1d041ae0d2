"""Structured Streaming jobs that incrementally update stored tables.

Punches and postings can be entered weeks late, so no job uses a watermark: late data is never
dropped, and results do not depend on arrival order, batch boundaries or restarts. Streaming state
is used only where it is bounded by the number of people or budget lines. State that grows over time
is persisted in stored tables.

Each job is a class whose ``start`` accepts any streaming DataFrame, such as a file or Kafka source.
The matching ``stream_*`` function replays a stored table through the job and returns the result.
"""
