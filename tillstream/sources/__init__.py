"""Reading, typing, profiling, importing and backing up the stored tables."""
