"""DataFrame operators: codec, validation, reports, sketches, sequences, clustering."""
