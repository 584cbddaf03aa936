"""Column names, units and defaults shared across the library.

A transaction has ``transaction_id``, ``transaction_dt`` (whole seconds since ``TIME_ORIGIN``),
``transaction_amt``, ``card1`` (the card), ``addr1`` (the location), ``device_info`` (the device) and,
once it is known, the label ``is_fraud``. Any other column is a candidate model feature.
"""

HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# The feature table is partitioned by ``period_no`` into periods of this length. The first and last are open-ended.
PERIOD = 4 * WEEK
MAX_PERIOD = 1_000

# 2017-12-01 00:00 UTC in epoch seconds. Every ``*_dt`` column is an offset from this time.
TIME_ORIGIN = 1_512_086_400

# Sentinel that sorts before every real timestamp and id.
MIN_TIMESTAMP = -(2**62)

TIME_ORDER = ("transaction_dt", "transaction_id")
ARRIVAL_ORDER = ("message_id",)

# Key columns that identify a row in any table that contains them.
ROW_KEYS = ("transaction_id", "message_id", "request_id")

REQUIRED_COLUMNS = ("transaction_id", "is_fraud", "transaction_dt", "transaction_amt")

# Placeholders for missing values: one for keys and categories, one for reports.
MISSING_KEY = "__nan__"
MISSING_LABEL = "(none)"

# Chronological split: the first 70% is for training the trees, the next 10% for calibration, the rest for validation.
TRAIN_FRACTION = 0.7
HISTORY_FRACTION = 0.8

# Message schema of the transaction topic. The label is not known when a message is sent.
MESSAGE_FIELDS = {
    "transaction_id": "bigint",
    "transaction_dt": "bigint",
    "transaction_amt": "double",
    "card1": "bigint",
    "addr1": "double",
    "device_info": "string",
}


class DataError(ValueError):
    """Raised when the input data is invalid for the requested operation."""
