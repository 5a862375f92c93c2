"""Defaults shared by the jobs; every one of them is also a function argument."""

TOPIC = "sensor-readings"

# Alert rule threshold, event-time lateness bound and alert window length.
DEFAULT_Z = 3.0
WATERMARK_DELAY = "5 minutes"
WATERMARK_SECONDS = 300
WINDOW_DURATION = "1 minute"

# Trigger intervals of the three layers (bronze, silver, gold).
BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "10 seconds"
GOLD_TRIGGER = "15 seconds"

# Alert grades, most severe first.
SEVERITIES = ("critical", "warning", "normal")

# The measures a reading carries and the two the detector grades.
MEASURES = ("temperature_c", "vibration_mm_s", "pressure_psi")
GRADED = (("temp", "temperature_c"), ("vib", "vibration_mm_s"))
