"""End-to-end jobs. Each takes input and output paths and is also a subcommand of ``python -m riskflow``."""
