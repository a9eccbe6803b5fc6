"""End-to-end jobs that combine operators and models to read and write stored tables."""
