"""Library tests. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""
