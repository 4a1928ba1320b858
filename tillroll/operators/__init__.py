"""DataFrame -> DataFrame operators: analytics, checks, sampling and generation."""
