"""Generic operators on DataFrames and timelines. No input table or column names are hard-coded,
except that the slot operators expect cell coordinates in ``pos`` and ``lane``."""
