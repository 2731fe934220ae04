"""Multi-step jobs built from the operators: printable documents and forecasts."""
