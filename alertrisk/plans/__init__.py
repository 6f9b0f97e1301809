"""End-to-end jobs that read extracts from an input directory and write results to an output directory."""
