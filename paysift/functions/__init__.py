"""Column -> Column expressions: routing, calibration, wording and text cleanup."""
