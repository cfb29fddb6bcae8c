"""Media, engagement curve and audience reports. Each takes DataFrames and returns a DataFrame."""
