"""The retail lakehouse composed from the operators: silver, gold, reports, governance
checks, run telemetry and the refresh workflows."""
