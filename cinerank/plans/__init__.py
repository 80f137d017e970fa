"""Jobs that compose the operators over the input tables of a base directory."""
