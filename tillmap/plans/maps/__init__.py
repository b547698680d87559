"""Jobs that process the customer report, boundary layers and sales territories."""
