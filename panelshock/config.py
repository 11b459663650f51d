"""Defaults shared by the jobs."""

# The ten commodities the price job keeps, matched exactly (case and spaces count):
# rice, chicken, beef, eggs, shallots, garlic, red chili, bird's eye chili, cooking oil, sugar.
ALLOWED_ITEMS = (
    "Beras",
    "Daging Ayam",
    "Daging Sapi",
    "Telur Ayam",
    "Bawang Merah",
    "Bawang Putih",
    "Cabai Merah",
    "Cabai Rawit",
    "Minyak Goreng",
    "Gula Pasir",
)

# Folder names of the two raw roots: price workbooks and search-index exports.
PRICE_ROOT = "pihps"
SIGNAL_ROOT = "trends"

# Largest lag, in rows, of the shock-to-signal lag sweep.
MAX_LAG = 30

# Rows shown by the ranked reports.
TOP_N = 20

# Rows per insert batch when publishing to a database.
JDBC_BATCH_SIZE = 5000

# Best lags are compared after rounding correlations to this many places,
# so that floating-point noise does not decide between equal correlations.
RANK_DECIMALS = 12
