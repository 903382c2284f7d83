"""Jobs that evaluate and calibrate stored scores."""
