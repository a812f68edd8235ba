"""Readers and decoders for input data: broker messages, landed files and stored change logs."""
