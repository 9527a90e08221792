"""End-to-end periodic pipelines on one database directory, where each step reads the output of earlier steps."""

from tablewright.plans.closing.runs import shop_daily_close, university_term_close

__all__ = [
    "shop_daily_close",
    "university_term_close",
]
