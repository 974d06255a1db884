"""Column expressions shared by the reports (all JVM-side built-ins)."""

from tillroll.functions.bands import visit_band
from tillroll.functions.metrics import KPI_COLUMNS, kpi_aggregates, kpi_finish, mean_as_double, sum_as_double
from tillroll.functions.months import month_index, month_of_index, shift_month, window_start
from tillroll.functions.predicates import known, merchant_filter, month_range, present, year_range

__all__ = [
    "KPI_COLUMNS", "kpi_aggregates", "kpi_finish", "mean_as_double", "sum_as_double",
    "known", "present", "merchant_filter", "month_range", "year_range",
    "month_index", "month_of_index", "shift_month", "window_start", "visit_band",
]
