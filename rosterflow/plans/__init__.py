"""Jobs: each takes DataFrames (or a session and paths) and returns a DataFrame."""
