"""Jobs that compose the operators into the bronze, silver and gold layers."""
