"""Structured Streaming jobs.

Lateness is judged by arrival time: a row counts iff its ``arrival_ts`` is before its window's
end plus the delay (plus the allowed lateness, where there is one).  That test is a plain row
filter, so results do not depend on how rows are split into micro-batches.  Spark's event-time
watermark on ``ts`` (largest ``ts`` seen minus the same delay) decides when state is final and
can be dropped.  Because rows arrive in arrival order and ``arrival_ts >= ts``, every row the
watermark would reject is also rejected by the row filter, and a window is only closed once no
counted row can still arrive for it.
"""
