"""A streaming source, and streaming jobs that resume from a checkpoint stored inside their target."""
