"""Rating models: fitting, scoring, tuning and diagnostics. Training and test rows must be valid ratings."""
