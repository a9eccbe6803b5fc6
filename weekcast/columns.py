"""Column names shared by all jobs.

A *series* is a product in one category. A *week* runs from Monday to Sunday and is identified by its end date.
"""

PRODUCT = "product_code"
WAREHOUSE = "warehouse"
CATEGORY = "product_category"
RAW_DATE = "order_date"
RAW_QUANTITY = "order_demand"

DAY = "order_day"
QUANTITY = "quantity"
N_LINES = "n_lines"
STATUS = "status"

WEEK = "week_end"
DEMAND = "order_demand"
IS_FUTURE = "is_future"
ORIGIN = "origin_week"
HORIZON = "horizon"
ACTUAL = "y_true"
PREDICTED = "y_pred"
FAMILY = "model_family"

SERIES_KEYS = (PRODUCT, CATEGORY)
SERIES_WEEK_KEYS = (*SERIES_KEYS, WEEK)
LINE_KEYS = (PRODUCT, WAREHOUSE, CATEGORY)
DAILY_KEYS = (*LINE_KEYS, DAY)
RAW_COLUMNS = (*LINE_KEYS, RAW_DATE, RAW_QUANTITY)

# Feature column names, matching the schema of saved feature tables.
LAG_YEAR = "y_lag_pre_year"
LAG_ONE_WEEK = "y_lag_pre_oneweek"
LAG_TWO_WEEKS = "y_lag_pre_twoweek"
LAG_FEATURES = (LAG_YEAR, LAG_ONE_WEEK, LAG_TWO_WEEKS)
STAT_FEATURES = (
    "lag_median_pre_weekofyear",
    "lag_min_pre_weekofyear",
    "lag_max_pre_weekofyear",
)
CYCLIC_FEATURES = ("sin_year", "cos_year", "sin_weekofyear", "cos_weekofyear")
TREND = "y_avg_sma"
N_HOLIDAYS = "n_holidays"
FEATURES = (*LAG_FEATURES, *STAT_FEATURES, *CYCLIC_FEATURES, TREND, N_HOLIDAYS)

# Optional features, enabled through settings.
MONTH_CYCLE_FEATURES = ("sin_month", "cos_month")
MONTH_STAT_FEATURES = ("lag_median_pre_month", "lag_min_pre_month", "lag_max_pre_month")
