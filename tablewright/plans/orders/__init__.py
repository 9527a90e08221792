"""Reports on orders and revenue, and jobs that append and purge orders."""

from tablewright.plans.orders.revenue import (
    product_month_pivot,
    product_monthly_revenue,
    region_quarter_revenue,
)
from tablewright.plans.orders.timeline import (
    daily_order_calendar,
    monthly_order_growth,
    order_calendar_fields,
    order_running_totals,
    order_sequence_deltas,
)
from tablewright.plans.orders.totals import (
    approx_order_deciles,
    customer_order_totals,
    order_discount_summary,
    order_total_reconciliation,
)
from tablewright.plans.orders.upkeep import cancelled_order_purge, order_intake_append

__all__ = [
    "approx_order_deciles",
    "cancelled_order_purge",
    "customer_order_totals",
    "daily_order_calendar",
    "monthly_order_growth",
    "order_calendar_fields",
    "order_discount_summary",
    "order_intake_append",
    "order_running_totals",
    "order_sequence_deltas",
    "order_total_reconciliation",
    "product_month_pivot",
    "product_monthly_revenue",
    "region_quarter_revenue",
]
