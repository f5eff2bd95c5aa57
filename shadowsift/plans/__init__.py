"""End-to-end jobs that combine operators and forest models and write their results to an output folder."""
