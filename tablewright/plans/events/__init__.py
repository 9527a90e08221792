"""Loading and reporting on the JSON event log."""

from tablewright.plans.events.load import event_store_load, page_view_report
from tablewright.plans.events.reports import user_event_timeline, weekly_event_report
from tablewright.plans.events.visits import visit_purchase_funnel

__all__ = [
    "event_store_load",
    "page_view_report",
    "user_event_timeline",
    "visit_purchase_funnel",
    "weekly_event_report",
]
