"""Default market and job settings, used when the caller does not override them."""

# Base currency: every rate is quoted in units of a currency per one unit of this one.
HOME_CURRENCY = "ORU"

# Hourly partitions, the summary table and the progress log use local time in this time zone.
LOCAL_ZONE = "Asia/Jerusalem"

# Maximum length of the currency column in the quote tables, in code points.
MAX_CODE_LENGTH = 10

# Micro-batch trigger interval for long-running streams.
BATCH_INTERVAL = "5 seconds"
