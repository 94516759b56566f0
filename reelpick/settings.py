"""Shared defaults that must be consistent across jobs."""

# Maximum number of movies in a recommendation list and in a top-N chart.
LIST_LENGTH = 20
CHART_LENGTH = 10

# Two movies are similar if their similarity is strictly above this threshold.
SIMILARITY_THRESHOLD = 0.6

# A rating strictly above this threshold counts as a like.
LIKE_THRESHOLD = 3.0

# Live scoring uses the current rating and the previous 20.
MAX_RECENT_RATINGS = 21

# Number of latent factors per user and per movie.
MODEL_RANK = 50

# Round scores to this many decimals before comparing, so summation order cannot affect ties or threshold checks.
SCORE_DECIMALS = 9
