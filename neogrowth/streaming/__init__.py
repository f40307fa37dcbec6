"""Structured Streaming jobs."""

from neogrowth.streaming.measurements import run_measurement_stream, start_measurement_stream

__all__ = ["run_measurement_stream", "start_measurement_stream"]
