"""DataFrame-to-DataFrame operators; each is a Spark plan built from native expressions."""
