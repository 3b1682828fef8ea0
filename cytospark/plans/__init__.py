"""End-to-end jobs and loads. Each takes its input and writes results to an output folder."""
