"""Linear sentiment models: fitting, scoring, calibration and storage."""
