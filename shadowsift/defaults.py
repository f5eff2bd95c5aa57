"""Default parameters for feature selection."""

SEED = 5043

# Random forest hyperparameters for each trial.
NUM_TREES = 500
MAX_DEPTH = 30
MAX_BINS = 32

# Vote rule: requires more than 0.8 * (13 - 1) hits, i.e. at least 10 of 13.
VOTE_TRIALS = 13
VOTE_RATIO = 0.8

# Z-test rules: 10 trials on 70% of the rows, at the 1% significance level.
ZSCORE_TRIALS = 10
TRAIN_FRACTION = 0.7
ALPHA = 0.01
# Logged runs used the rounded critical value for that level, as published in z-tables.
LOGGED_CRITICAL_Z = 2.575829
