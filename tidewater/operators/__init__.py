"""DataFrame-to-DataFrame operators: word counts, keyed folds, windows, running
totals, changelogs, approximate sketches, counters and user-function surfaces."""
