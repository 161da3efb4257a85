"""Patient cohort: profiling, descriptive and inferential statistics, and learned severity models."""
