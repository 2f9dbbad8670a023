"""Constants shared by sequences, saved models and reports, plus Spark session config keys."""

# Features of each sequence step, in the order that saved models expect.
FEATURES = (
    "time",
    "time_diff",
    "device",
    "country",
    "auction",
    "merchandise",
    "same_auction_flag",
    "same_device_flag",
)

# Categorical string columns that are encoded as integers.
CATEGORIES = ("device", "country", "auction", "merchandise")

# Fill values for a null country and for nulls in the other categorical columns.
MISSING_COUNTRY = "unknown"
MISSING_CATEGORY = "nan"

# Code for values that are not in the encoding dictionary.
UNSEEN_CODE = -1

# Bids are ordered by time, with bid_id as the tiebreaker.
BID_ORDER = ("time", "bid_id")

# Steps per sequence: longer histories are truncated to their earliest bids, shorter ones are padded.
MAX_LEN = 500

# Random seed for all splits, sampling and weight initialisation.
SEED = 42

HUMAN = 0
BOT = 1

CLASSIFIER = "classifier"
AUTOENCODER = "autoencoder"

# Per model type: the score above which a bidder is classified as a bot, and the grid used to tune it.
THRESHOLDS = {CLASSIFIER: 0.4, AUTOENCODER: 0.7}
THRESHOLD_GRIDS = {
    CLASSIFIER: (0.3, 0.4, 0.5, 0.6, 0.7),
    AUTOENCODER: (0.5, 0.7, 0.9, 1.1, 1.3, 1.5),
}

# Session configs as (key, default) pairs: the broadcast size limits for measured tables and for Bloom filters,
# the row count below which a group is not worth splitting, the maximum rows per task, and whether synthetic
# bot generation requires exact nearest neighbours.
BROADCAST_BYTES_CONF = ("spark.gavelwatch.broadcastBytes", str(64 * 2**20))
BLOOM_BYTES_CONF = ("spark.gavelwatch.bloomBytes", str(256 * 2**20))
MIN_TASK_ROWS_CONF = ("spark.gavelwatch.minTaskRows", "20000")
MAX_TASK_ROWS_CONF = ("spark.gavelwatch.maxTaskRows", "500000")
EXACT_NEIGHBOURS_CONF = ("spark.gavelwatch.exactNeighbours", "true")
