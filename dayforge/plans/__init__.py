"""Day-level jobs that compose the operators with storage, and the whole daily run."""
