"""DataFrame-to-DataFrame operators over tune events, extracts and telemetry."""
