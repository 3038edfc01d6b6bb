"""Heat, moisture and respiration estimates derived from recorded data."""

__all__ = []
