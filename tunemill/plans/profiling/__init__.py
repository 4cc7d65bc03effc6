"""Profile the sources and output: missing values, duplicates, frequencies and distributions."""
