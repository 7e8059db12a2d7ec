"""Generic, domain-independent DataFrame operators. Each tolerates heavy key skew."""
