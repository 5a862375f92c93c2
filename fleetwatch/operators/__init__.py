"""DataFrame -> DataFrame transforms, grouped by layer and purpose.

``messages``   raw capture and encoding of topic messages
``cleaning``   parsing, validation, rejection reasons and deduplication
``stats``      event-time window statistics
``rules``      alert flags, severities and per-reading z-scores
``reports``    the fleet report over the alert table
``topic``      health of the message log (load, gaps, lag, formats)
``history``    per-device history over readings and alerts
``incidents``  maintenance reports joined with alerts and readings
``evaluation`` labelled test data and threshold backtests
``approx``     sketches: quantiles, distinct counts, heavy hitters
``models``     robust baselines, device clustering and spike scoring
``sequence``   ordered per-key scans that stay parallel on hot keys
"""
