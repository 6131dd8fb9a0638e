"""Source table readers, and storage for reports, exports and mutable tables."""
