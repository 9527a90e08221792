"""Reports and bulk updates for the product catalog and its JSON documents."""

from tablewright.plans.products.reports import (
    product_price_list,
    product_search,
    product_yearly_summary,
)
from tablewright.plans.products.specs import (
    catalog_spec_extract,
    catalog_spec_search,
    category_price_report,
    product_tag_index,
    tag_frequency,
    top_brands,
)
from tablewright.plans.products.updates import (
    catalog_spec_edits,
    product_price_stock_update,
    product_update_preview,
)

__all__ = [
    "catalog_spec_edits",
    "catalog_spec_extract",
    "catalog_spec_search",
    "category_price_report",
    "product_price_list",
    "product_price_stock_update",
    "product_search",
    "product_tag_index",
    "product_update_preview",
    "product_yearly_summary",
    "tag_frequency",
    "top_brands",
]
