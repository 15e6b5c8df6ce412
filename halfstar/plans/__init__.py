"""End-to-end jobs. Each reads its inputs, writes named tables to an output directory and returns its ``TableStore``."""
