"""Column builders shared by the analyses."""

from tillroll.functions.dates import (
    DEFAULT_AS_OF,
    as_of_date,
    month_boundaries,
    month_label,
    month_start,
    year_boundaries,
)
from tillroll.functions.numeric import (
    int_div,
    per_unit_price,
    percent_change,
    percent_of,
    ratio,
    round2,
    truncated_mean,
)
from tillroll.functions.segments import (
    age_group,
    classify,
    cost_range,
    customer_type,
    product_segment,
    versus_average,
    versus_previous,
)
from tillroll.functions.sketches import approx_distinct
from tillroll.functions.text import concat_text, join_names, percent_text, short_number

__all__ = [
    "DEFAULT_AS_OF", "age_group", "approx_distinct", "as_of_date", "classify", "concat_text", "cost_range",
    "customer_type", "int_div", "join_names", "month_boundaries", "month_label",
    "month_start", "per_unit_price", "percent_change", "percent_of", "percent_text",
    "product_segment", "ratio", "round2", "short_number", "truncated_mean",
    "versus_average", "versus_previous", "year_boundaries",
]
