"""Jobs that predict heart disease from patient examination records."""
