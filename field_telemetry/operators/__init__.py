"""DataFrame-to-DataFrame operators of the sensor and forecast pipelines."""
