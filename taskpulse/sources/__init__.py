"""Reading, validating and publishing export files, and report sinks."""
