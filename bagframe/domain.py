"""Domain constants and column groups for the household data, shared by all jobs."""

# Economic classes and education tiers. Each value's index is its numeric code.
CLASSES = ("lower", "middle", "upper")
LOWER, MIDDLE, UPPER = CLASS_CODES = (0, 1, 2)
EDUCATION_TIERS = ("Primary", "Secondary", "Higher")

# Predicted probability columns, one per class.
PROBABILITY_COLUMNS = ("p0", "p1", "p2")

# Reference year for computing ages.
INTERVIEW_YEAR = 1994

# Minimum weekly hours for full-time work, and the education level of a bachelor's degree.
FULL_TIME_HOURS = 35
DEGREE_EDUCATION_NUM = 13

CAPITAL_COLUMNS = ("capital_gain", "capital_loss", "net_capital_asset")

# High-cardinality categoricals are target-encoded; low-cardinality ones are ordinal-encoded alphabetically.
HIGH_CARDINALITY_COLUMNS = (
    "occupation",
    "workclass",
    "education",
    "native_country",
    "race",
)
LOW_CARDINALITY_COLUMNS = ("relationship", "marital_status", "sex", "interview_mode")

PERSON_KEY = ("bag_id", "person_idx")

# Uninformative columns: constants, a near-constant, a positional index and a multiple of weekly hours.
NOISE_COLUMNS = (
    "processing_flag",
    "survey_year",
    "currency_code",
    "poverty_line_usd",
    "is_adult_flag",
    "person_idx",
    "annual_hours_est",
)

N_FOLDS = 5
SEED = 42
