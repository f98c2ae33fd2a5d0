"""Card fraud detection on Spark: batch card profiling, streaming transaction scoring, and reporting on both."""

__version__ = "0.1.0"
