"""Models trained on the directory and its inputs to prioritize lookups, classify sheets and detect duplicates."""
