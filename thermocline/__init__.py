"""Fleet processing of ocean temperature loggers on Spark.

Raw logger, tank-calibration, reference-instrument and platform telemetry
tables go in; calibrated, positioned, state-labelled readings, site visits and
their reports come out. Every job is a lazy DataFrame plan; only sinks act.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
