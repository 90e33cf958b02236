"""Graph analysis of the airport and flight network."""
