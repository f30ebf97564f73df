"""Generic DataFrame operators with no course- or video-specific logic."""
