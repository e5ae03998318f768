"""Named jobs: each reads the tables in one folder and returns its result as a DataFrame."""
