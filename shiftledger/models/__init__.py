"""Fitted models of expected behaviour and anomaly detection for lines, runs and log entries."""
