"""End-to-end jobs that read input paths and write output directories or named tables. Run by the CLI."""
