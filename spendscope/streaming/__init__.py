"""Tables maintained incrementally with Structured Streaming.

No job uses a watermark, so late data is never dropped. Each job converges to the same result as
its batch counterpart, regardless of micro-batch boundaries, input order or restarts.
"""
