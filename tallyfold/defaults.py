"""Default business rules and model settings. Operators accept overrides as parameters."""

from datetime import date

# Manually reversed sales whose invoice numbers have no cancellation prefix.
CANCELLED_INVOICES = ("581483", "541431", "556444")

# Raw country names mapped to the canonical names used in reports and on the map.
COUNTRY_ALIASES = {"EIRE": "Ireland"}

# Stock codes for non-merchandise revenue: postage, manual entries and marketplace fees.
FEE_CODES = ("DOT", "POST", "M", "AMAZONFEE")

# Invoice amounts (GBP) used to match suspicious sales with their reversals.
SUSPICIOUS_AMOUNTS = (
    "168469.60",
    "77183.60",
    "38970.00",
    "22998.40",
    "17836.46",
    "16888.02",
    "16453.71",
)

# Product families and individual stock codes returned by the catalogue lookup.
LOOKUP_FAMILIES = ("15056", "16161")
LOOKUP_CODES = ("16014", "16015", "16016")

# Lower bounds of the bands for purchases per customer and revenue (GBP) per country.
PURCHASE_BANDS = (1, 2, 3, 4, 5, 6, 11, 16, 21)
REVENUE_BANDS = (0, 50000, 100000, 150000, 200000, 250000, 300000)

# Minimum itemset support (as a fraction of all baskets) and association rule confidence.
MIN_SUPPORT = 0.025
MIN_CONFIDENCE = 0.5

# Implicit-feedback ALS: latent factors, regularization, confidence scaling, iterations, top-k.
ALS_RANK = 10
ALS_REGULARIZATION = 0.1
ALS_ALPHA = 1.0
ALS_ITERATIONS = 10
NUM_RECOMMENDATIONS = 5

# Stock price analysis: start date (inclusive), end date (exclusive), months per price chart.
STUDY_START = date(2019, 1, 1)
STUDY_END = date(2021, 1, 1)
CHART_MONTHS = 6

# Bollinger bands: rolling window size in bars, and standard deviations on each side.
BOLLINGER_WINDOW = 20
BOLLINGER_NUM_STD = 2.0

# Forecasts: training fraction, minimum returns per fit, horizon, prediction interval levels.
TRAIN_FRACTION = 0.9
MIN_TRAINING_RETURNS = 10
FORECAST_STEPS = 15
FORECAST_LEVELS = (80, 95)

SEED = 42
