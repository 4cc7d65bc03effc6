"""Library tests. TEST_DATA_DIR must point to the parent of the sample data directories."""
