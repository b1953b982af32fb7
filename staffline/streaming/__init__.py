"""Structured Streaming jobs over landing and upload folders."""

from staffline.streaming.landing import LandingStream

__all__ = ["LandingStream"]
