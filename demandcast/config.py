"""Names and constants shared by every layer."""

# The four shop actions, in the column order used by the weekly panel's counts.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# Keys of one weekly panel row.
PANEL_KEYS = ("year_week", "product_id", "category_id", "price")

# Product series used by the history features.
SERIES_KEYS = ("product_id", "category_id")

# A user's journey on one product, and the order of its events.
JOURNEY_KEYS = ("user_id", "product_id")
JOURNEY_ORDER = ("event_time", "event_seq")

# The 13 model features, in model order, and the label.
FEATURES = (
    "product_id",
    "category_id",
    "price",
    "product_popularity",
    "brand_popularity",
    "session_activity",
    "Week_Part",
    "product_brand_mix",
    "view_last_3_weeks",
    "purchase_last_3_weeks",
    "remove_from_cart_last_3_weeks",
    "cart_last_3_weeks",
    "year_week",
)
LABEL = "purchase"

# Monthly files: three training months and two test months.
TRAIN_FILES = ("2019-Oct.csv", "2019-Nov.csv", "2019-Dec.csv")
TEST_FILES = ("2020-Jan.csv", "2020-Feb.csv")

# Funnel transition labels.
VIEW_TO_CART = "view_to_cart"
CART_TO_PURCHASE_REMOVE = "cart_to_purchase/remove"

# Tree counts searched when tuning the forest.
FOREST_TREE_GRID = (50, 100, 200, 300, 400, 500)

# Small constant added to the actual value in relative error metrics.
METRIC_EPS = 1e-10

# Demand rounding: a fraction strictly above this rounds up.
ROUND_UP_ABOVE = 0.75
