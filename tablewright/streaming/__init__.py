"""Streaming jobs that process files as they arrive and restart without losing or duplicating rows."""

from tablewright.streaming.enrollments import stream_enrollment_guard
from tablewright.streaming.events import stream_event_counts
from tablewright.streaming.orders import stream_order_audit
from tablewright.streaming.students import (
    stream_guarded_ingest,
    stream_log_catch_up,
    stream_student_upsert,
)

__all__ = [
    "stream_enrollment_guard",
    "stream_event_counts",
    "stream_guarded_ingest",
    "stream_log_catch_up",
    "stream_order_audit",
    "stream_student_upsert",
]
