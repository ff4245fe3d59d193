"""PII detection using regex patterns, plus a semi-Markov CRF for entities they cannot match."""
