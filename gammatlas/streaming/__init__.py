"""Structured Streaming jobs that incrementally update tables as readings and uploads arrive.

Phones upload days late and some clocks are far in the future, so no job uses a watermark, which
would drop rows. Jobs keyed only by time or grid cell have bounded key cardinality and use Spark's
state store. Jobs whose key cardinality grows with the fleet are stateless, and merge each
micro-batch into the affected date partitions of the table.
"""
