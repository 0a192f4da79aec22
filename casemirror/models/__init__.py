"""Case text models for early surveillance, without waiting for a death certificate or a keyword match."""
